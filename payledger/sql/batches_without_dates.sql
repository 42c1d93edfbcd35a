-- Payout batches named in order lines that a first run never books.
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
rollup AS (
    SELECT order_id,
           arg_min(bank_order_id, line_seq) FILTER (WHERE bank_order_id IS NOT NULL) AS bank_order_id
    FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id),
named AS (
    SELECT DISTINCT r.bank_order_id
    FROM erp_exports e JOIN rollup r ON e.order_id = r.order_id
    WHERE e.doc_no IS NOT NULL AND r.bank_order_id IS NOT NULL),
per_batch AS (
    SELECT bank_order_id, count(*) AS n_lines,
           count(*) FILTER (WHERE bank_order_date IS NULL) AS lines_without_date
    FROM offer_transactions WHERE bank_order_id IS NOT NULL GROUP BY bank_order_id)
SELECT p.bank_order_id, p.n_lines, p.lines_without_date,
       p.bank_order_id IN (SELECT bank_order_id FROM named) AS named_by_document,
       false AS discovered
FROM per_batch p
WHERE p.bank_order_id NOT IN (SELECT bank_order_id FROM discovered)
