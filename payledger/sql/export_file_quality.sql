-- Per ERP export file: missing fields, repeats within the file and re-exports.
WITH flagged AS (
    SELECT e.*,
           doc_no IS NOT NULL AND EXISTS (
               SELECT 1 FROM erp_exports o
               WHERE o.doc_no = e.doc_no AND o.export_file = e.export_file AND o.row_seq < e.row_seq)
               AS repeated,
           doc_no IS NOT NULL AND EXISTS (
               SELECT 1 FROM erp_exports o
               WHERE o.doc_no = e.doc_no AND o.export_file <> e.export_file AND o.row_seq < e.row_seq)
               AS reexported
    FROM erp_exports e)
SELECT export_file, count(*) AS n_rows,
       count(*) FILTER (WHERE doc_no IS NULL) AS no_doc_no,
       count(*) FILTER (WHERE order_id IS NULL) AS no_order_id,
       count(*) FILTER (WHERE doc_date IS NULL) AS no_date,
       count(*) FILTER (WHERE amount IS NULL) AS no_amount,
       count(*) FILTER (WHERE repeated) AS repeated_in_file,
       count(*) FILTER (WHERE reexported) AS reexported
FROM flagged GROUP BY export_file
