-- Order lines of the two main shops from 2025-02-28 through 2025-05-31.
SELECT line_seq, order_id, campaign_id, order_date, offer_status, delivered_or_returned,
       billing_price, netting_amount, bank_order_id, bank_order_date, report_file
FROM offer_transactions
WHERE campaign_id IN (21870441, 104552309)
  AND order_date IS NOT NULL
  AND CAST(order_date AS DATE) BETWEEN DATE '2025-02-28' AND DATE '2025-05-31'
