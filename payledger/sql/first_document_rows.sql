-- First exported row per document number, with row and distinct-amount counts.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) AS rk,
           count(*) OVER (PARTITION BY doc_no) AS n_rows
    FROM erp_exports WHERE doc_no IS NOT NULL),
amounts AS (
    SELECT doc_no, count(DISTINCT amount) AS n_amounts
    FROM erp_exports WHERE doc_no IS NOT NULL GROUP BY doc_no)
SELECT r.doc_no, r.row_seq, r.export_file, r.order_id, r.amount, r.author, r.n_rows, a.n_amounts
FROM ranked r JOIN amounts a ON r.doc_no = a.doc_no
WHERE rk = 1
