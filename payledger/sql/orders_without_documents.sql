-- Marketplace orders that no ERP document names.
SELECT order_id, min(order_date) AS first_order_date, count(*) AS n_lines,
       CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS marketplace_amount,
       min(campaign_id) AS campaign_id
FROM offer_transactions
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM erp_exports WHERE doc_no IS NOT NULL AND order_id IS NOT NULL)
GROUP BY order_id
