-- Per united order report: repeated lines, missing keys and values, odd statuses.
SELECT report_file, count(*) AS n_rows,
       count(*) - count(DISTINCT line_seq) AS repeated_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS no_order_id,
       count(*) FILTER (WHERE delivered_or_returned IS NULL) AS no_qty,
       count(*) FILTER (WHERE billing_price IS NULL) AS no_price,
       count(*) FILTER (WHERE bank_order_id IS NOT NULL AND bank_order_date IS NULL) AS bank_id_without_date,
       count(*) FILTER (WHERE offer_status IS NOT NULL
                        AND offer_status NOT IN ('DELIVERED', 'RETURNED', 'CANCELLED', 'DELIVERY')) AS odd_status
FROM offer_transactions GROUP BY report_file
