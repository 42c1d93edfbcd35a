-- Totals, coverage, time range and report status of every payout batch.
SELECT s.bank_order_id,
       CAST(coalesce(sum(transaction_sum) FILTER (WHERE report_member = 'netting_report_accruals.csv'), 0) AS DECIMAL(18,2)) AS accrual_total,
       CAST(coalesce(sum(transaction_sum) FILTER (WHERE report_member = 'netting_report_returns_and_compensations.csv'), 0) AS DECIMAL(18,2)) AS return_total,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       count(*) FILTER (WHERE order_id IS NULL) AS rows_without_order,
       min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts, max(loaded_at) AS last_loaded_at,
       s.bank_order_id IN (SELECT bank_order_id FROM report_manifest WHERE report_id IS NOT NULL) AS report_known
FROM settlement_transactions s
GROUP BY s.bank_order_id
