-- Documents table after merging every monthly export insert-only, earliest month first.
WITH rows AS (
    SELECT *, regexp_extract(export_file, '(\d{4}-\d{2})', 1) AS export_month
    FROM erp_exports WHERE doc_no IS NOT NULL),
firsts AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY export_month, row_seq) = 1),
versions AS (SELECT doc_no, count(*) AS versions FROM rows GROUP BY doc_no)
SELECT f.doc_no, f.row_seq, f.export_file AS first_file, f.doc_date, f.order_id, f.amount, f.author,
       v.versions
FROM firsts f JOIN versions v ON f.doc_no = v.doc_no
