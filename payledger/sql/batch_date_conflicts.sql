-- Payout batches whose order lines give more than one bank date.
WITH discovered AS (
    WITH rollup AS (
        SELECT order_id,
               arg_min(bank_order_id, line_seq) FILTER (WHERE bank_order_id IS NOT NULL) AS bank_order_id,
               CAST(strptime(arg_min(bank_order_date, line_seq) FILTER (WHERE bank_order_date IS NOT NULL),
                             '%d.%m.%Y') AS DATE) AS bank_order_date
        FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id),
    named AS (
        SELECT e.row_seq, r.bank_order_id, r.bank_order_date
        FROM erp_exports e JOIN rollup r ON e.order_id = r.order_id
        WHERE e.doc_no IS NOT NULL AND r.bank_order_id IS NOT NULL),
    first_named AS (
        SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY bank_order_id ORDER BY row_seq) = 1)
    SELECT bank_order_id, bank_order_date, row_seq AS first_row_seq,
           CAST(date_trunc('month', bank_order_date - INTERVAL 1 MONTH) AS DATE) AS settlement_period
    FROM first_named
    WHERE bank_order_date IS NOT NULL),
dated AS (
    SELECT bank_order_id, CAST(strptime(bank_order_date, '%d.%m.%Y') AS DATE) AS d
    FROM offer_transactions WHERE bank_order_id IS NOT NULL),
per_batch AS (
    SELECT bank_order_id, list(DISTINCT d ORDER BY d) FILTER (WHERE d IS NOT NULL) AS dates,
           count(*) AS n_lines
    FROM dated GROUP BY bank_order_id)
SELECT p.bank_order_id, p.dates, p.n_lines, x.bank_order_date AS discovered_date
FROM per_batch p LEFT JOIN discovered x ON p.bank_order_id = x.bank_order_id
WHERE len(p.dates) >= 2
