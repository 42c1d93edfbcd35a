-- What the marketplace owes each shop, rolled forward month by month.
WITH lines AS (
    SELECT DISTINCT line_seq, order_id, campaign_id, order_date, delivered_or_returned * billing_price AS amount, netting_amount,
           coalesce(upper(regexp_replace(offer_status, '^\s+|\s+$', '', 'g')), '') <> 'RETURNED' AS owed
    FROM offer_transactions WHERE order_id IS NOT NULL),
orders AS (
    SELECT order_id, arg_min(campaign_id, line_seq) AS campaign_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS month,
           coalesce(sum(amount) FILTER (WHERE owed), 0) AS billed, coalesce(sum(netting_amount) FILTER (WHERE owed), 0) AS points
    FROM lines GROUP BY order_id HAVING min(order_date) IS NOT NULL),
moves AS (
    SELECT campaign_id, month, billed, points, 0 AS paid FROM orders
    UNION ALL
    SELECT o.campaign_id, CAST(date_trunc('month', coalesce(s.transaction_ts, s.loaded_at)) AS DATE), 0, 0, coalesce(s.transaction_sum, 0)
    FROM (SELECT DISTINCT * FROM settlement_transactions) s JOIN orders o ON o.order_id = s.order_id
    WHERE coalesce(s.transaction_type, '') NOT IN ('compensation', 'storage_charge')),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM moves), (SELECT max(month) FROM moves), INTERVAL 1 MONTH)) AS DATE) AS month),
filled AS (
    SELECT campaign_id, month, billed, points, paid FROM moves
    UNION ALL SELECT c.campaign_id, m.month, 0, 0, 0 FROM (SELECT DISTINCT campaign_id FROM moves) c, months m),
totals AS (
    SELECT campaign_id, month, sum(billed) AS billed, sum(points) AS points, sum(paid) AS paid FROM filled GROUP BY ALL)
SELECT campaign_id, month,
       sum(billed - points - paid) OVER (PARTITION BY campaign_id ORDER BY month) - (billed - points - paid) AS opening,
       billed, points, paid, sum(billed - points - paid) OVER (PARTITION BY campaign_id ORDER BY month) AS closing
FROM totals
