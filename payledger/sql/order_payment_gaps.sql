-- Billed amount of every order against all money paid or refunded for it.
WITH billed AS (
    SELECT order_id, CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS marketplace_amount
    FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id),
paid AS (
    SELECT order_id,
           coalesce(sum(transaction_sum) FILTER (WHERE report_member = 'netting_report_accruals.csv'), 0) AS accrued,
           coalesce(sum(transaction_sum) FILTER (WHERE report_member = 'netting_report_returns_and_compensations.csv'), 0) AS returned,
           count(DISTINCT bank_order_id) AS n_batches
    FROM settlement_transactions WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT b.order_id, b.marketplace_amount,
       CAST(coalesce(p.accrued, 0) AS DECIMAL(18,2)) AS accrued,
       CAST(coalesce(p.returned, 0) AS DECIMAL(18,2)) AS returned,
       CAST(b.marketplace_amount - coalesce(p.accrued, 0) - coalesce(p.returned, 0) AS DECIMAL(18,2)) AS gap,
       coalesce(p.n_batches, 0) AS n_batches
FROM billed b LEFT JOIN paid p ON b.order_id = p.order_id
