-- Money of ignored payout batches in periods that discovered several.
WITH batches AS (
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
choice AS (
    SELECT settlement_period, arg_max(bank_order_id, first_row_seq) AS chosen_batch,
           count(*) AS n_batches
    FROM batches GROUP BY settlement_period HAVING count(*) >= 2),
doc_orders AS (SELECT DISTINCT order_id FROM erp_exports WHERE doc_no IS NOT NULL AND order_id IS NOT NULL),
lost AS (
    SELECT b.settlement_period, sum(s.transaction_sum) AS lost
    FROM settlement_transactions s
    JOIN batches b ON s.bank_order_id = b.bank_order_id
    JOIN choice c ON b.settlement_period = c.settlement_period AND b.bank_order_id <> c.chosen_batch
    WHERE s.order_id IN (SELECT order_id FROM doc_orders)
      AND s.report_member IN ('netting_report_accruals.csv',
                              'netting_report_returns_and_compensations.csv')
    GROUP BY b.settlement_period)
SELECT c.settlement_period, c.chosen_batch, c.n_batches,
       CAST(coalesce(l.lost, 0) AS DECIMAL(18,2)) AS ignored_amount
FROM choice c LEFT JOIN lost l ON c.settlement_period = l.settlement_period
