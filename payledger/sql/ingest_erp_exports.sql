-- Typed ERP documents: rows with a document number, day-first times, whole-rouble amounts.
SELECT row_seq, export_file, doc_no,
       strptime(doc_date, '%d.%m.%Y %H:%M:%S') AS doc_ts,
       CAST(month(strptime(doc_date, '%d.%m.%Y %H:%M:%S')) AS INTEGER) AS report_month,
       order_id, CAST(round_even(amount, 0) AS DECIMAL(18,2)) AS erp_amount, author
FROM erp_exports
WHERE doc_no IS NOT NULL
