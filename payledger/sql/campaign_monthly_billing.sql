-- Lines, orders, billed amount and points per shop and order month.
SELECT campaign_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS billed,
       CAST(coalesce(sum(netting_amount), 0) AS DECIMAL(18,2)) AS points
FROM offer_transactions
GROUP BY 1, 2
