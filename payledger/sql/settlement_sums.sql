-- Netting transactions summed per payout batch, order and kind.
SELECT bank_order_id, order_id,
       CASE report_member WHEN 'netting_report_accruals.csv' THEN 'accrual'
                          WHEN 'netting_report_returns_and_compensations.csv' THEN 'return' END AS kind,
       CAST(coalesce(sum(transaction_sum), 0) AS DECIMAL(18,2)) AS amount,
       count(*) AS n_rows
FROM settlement_transactions
WHERE order_id IS NOT NULL
GROUP BY ALL
