-- Netting rows equal in all eight columns that landed more than once.
SELECT bank_order_id, report_member, order_id, offer_sku, transaction_type, transaction_sum,
       transaction_ts, loaded_at, count(*) AS copies
FROM settlement_transactions
GROUP BY ALL
HAVING count(*) >= 2
