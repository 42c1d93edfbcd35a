-- Typed settlements of both netting report members.
SELECT bank_order_id,
       CASE report_member WHEN 'netting_report_accruals.csv' THEN 'accrual'
                          WHEN 'netting_report_returns_and_compensations.csv' THEN 'return' END AS kind,
       order_id, transaction_type, transaction_sum AS amount, transaction_ts, loaded_at
FROM settlement_transactions
