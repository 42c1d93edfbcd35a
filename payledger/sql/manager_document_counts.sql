-- Per order: documents by managers and by the integration account (first rows per doc_no).
WITH docs AS (
    SELECT * FROM erp_exports WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1),
counted AS (
    SELECT d.order_id,
           count(*) FILTER (WHERE ar.role = 'manager') AS manager_docs,
           count(*) FILTER (WHERE ar.role = 'integration') AS integration_docs
    FROM docs d LEFT JOIN author_roles ar ON d.author = ar.author
    WHERE d.order_id IS NOT NULL GROUP BY d.order_id)
SELECT order_id, manager_docs, integration_docs,
       manager_docs > 0 AND integration_docs > 0 AS superseded
FROM counted
