-- Compensations and storage charges per payout batch and type.
SELECT bank_order_id, transaction_type, count(*) AS n_rows,
       CAST(coalesce(sum(transaction_sum), 0) AS DECIMAL(18,2)) AS total,
       count(*) FILTER (WHERE order_id IS NULL) AS rows_without_order
FROM settlement_transactions
WHERE transaction_type IN ('compensation', 'storage_charge')
GROUP BY 1, 2
