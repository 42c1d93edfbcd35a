-- First ERP rows whose order is missing or has no marketplace lines.
WITH docs AS (
    SELECT * FROM erp_exports WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1)
SELECT doc_no, order_id, amount, export_file,
       CASE WHEN order_id IS NULL THEN 'no_order_id' ELSE 'no_lines' END AS reason
FROM docs
WHERE order_id IS NULL
   OR order_id NOT IN (SELECT order_id FROM offer_transactions WHERE order_id IS NOT NULL)
