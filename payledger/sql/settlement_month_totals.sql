-- Monthly netting totals by kind.
SELECT CAST(date_trunc('month', transaction_ts) AS DATE) AS month,
       CASE report_member WHEN 'netting_report_accruals.csv' THEN 'accrual'
                          WHEN 'netting_report_returns_and_compensations.csv' THEN 'return' END AS kind,
       CAST(coalesce(sum(transaction_sum), 0) AS DECIMAL(18,2)) AS total,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, count(DISTINCT bank_order_id) AS n_batches
FROM settlement_transactions
GROUP BY 1, 2
