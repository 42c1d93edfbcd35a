-- Documents exported more than once with differing amounts.
SELECT doc_no,
       arg_min(amount, row_seq) AS first_amount, arg_max(amount, row_seq) AS last_amount,
       arg_min(export_file, row_seq) AS first_file, arg_max(export_file, row_seq) AS last_file,
       count(*) AS n_rows, count(DISTINCT export_file) AS n_files
FROM erp_exports
WHERE doc_no IS NOT NULL
GROUP BY doc_no
HAVING count(*) >= 2 AND count(DISTINCT amount) >= 2
