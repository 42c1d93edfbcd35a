-- Typed order lines with the month of the report they were read from.
SELECT CAST(strptime(regexp_extract(report_file, 'united_orders_(\d{4}-\d{2})', 1), '%Y-%m') AS DATE)
           AS report_month,
       line_seq, order_id, campaign_id, order_date, offer_sku, offer_status,
       delivered_or_returned AS qty, billing_price, netting_amount AS points, bank_order_id,
       CAST(strptime(bank_order_date, '%d.%m.%Y') AS DATE) AS bank_order_date
FROM offer_transactions
