-- Loyalty points per report month, summed over first rows per document.
WITH docs AS (
    SELECT doc_no, order_id,
           CAST(month(strptime(doc_date, '%d.%m.%Y %H:%M:%S')) AS INTEGER) AS report_month
    FROM erp_exports WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1),
points AS (
    SELECT order_id, coalesce(sum(netting_amount), 0) AS points
    FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT d.report_month, CAST(sum(coalesce(p.points, 0)) AS DECIMAL(18,2)) AS points,
       count(*) AS n_docs, count(*) FILTER (WHERE coalesce(p.points, 0) <> 0) AS docs_with_points
FROM docs d LEFT JOIN points p ON d.order_id = p.order_id
WHERE d.report_month IS NOT NULL
GROUP BY d.report_month
