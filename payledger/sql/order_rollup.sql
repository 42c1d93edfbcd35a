-- One row per order: billed amount, points, first non-null status and payout batch.
SELECT order_id,
       CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS marketplace_amount,
       CAST(coalesce(sum(netting_amount), 0) AS DECIMAL(18,2)) AS points,
       arg_min(offer_status, line_seq) FILTER (WHERE offer_status IS NOT NULL) AS order_status,
       arg_min(bank_order_id, line_seq) FILTER (WHERE bank_order_id IS NOT NULL) AS bank_order_id,
       CAST(strptime(arg_min(bank_order_date, line_seq) FILTER (WHERE bank_order_date IS NOT NULL),
                     '%d.%m.%Y') AS DATE) AS bank_order_date,
       count(*) AS n_lines
FROM offer_transactions
WHERE order_id IS NOT NULL
GROUP BY order_id
