-- Returned goods per order against the refunds paid for it.
WITH returned AS (
    SELECT order_id, CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS returned_amount
    FROM offer_transactions
    WHERE order_id IS NOT NULL AND upper(regexp_replace(offer_status, '^\s+|\s+$', '', 'g')) = 'RETURNED'
    GROUP BY order_id),
refunds AS (
    SELECT order_id, sum(transaction_sum) AS refunded
    FROM settlement_transactions WHERE order_id IS NOT NULL AND transaction_type = 'refund'
    GROUP BY order_id)
SELECT r.order_id, r.returned_amount, CAST(coalesce(f.refunded, 0) AS DECIMAL(18,2)) AS refunded,
       CAST(r.returned_amount + coalesce(f.refunded, 0) AS DECIMAL(18,2)) AS difference
FROM returned r LEFT JOIN refunds f ON r.order_id = f.order_id
