-- Days from each order's date to its first payout accrual.
WITH acc AS (
    SELECT order_id, min(transaction_ts) AS first_accrual_ts
    FROM settlement_transactions
    WHERE order_id IS NOT NULL AND report_member = 'netting_report_accruals.csv'
    GROUP BY order_id),
ord AS (
    SELECT order_id, min(order_date) AS order_date
    FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT a.order_id, o.order_date, a.first_accrual_ts,
       CAST(CAST(a.first_accrual_ts AS DATE) - CAST(o.order_date AS DATE) AS INTEGER) AS lag_days
FROM acc a LEFT JOIN ord o ON a.order_id = o.order_id
