-- The latest order before a document without an order number that has its whole-rouble amount.
WITH first_rows AS (
    SELECT doc_no, order_id, strptime(doc_date, '%d.%m.%Y %H:%M:%S') AS doc_ts,
           CAST(round_even(amount, 0) AS DECIMAL(18,2)) AS erp_amount
    FROM erp_exports WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1),
free_orders AS (
    SELECT order_id, min(order_date) AS first_order_date,
           round_even(coalesce(sum(delivered_or_returned * billing_price), 0), 0) AS amount
    FROM offer_transactions
    WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM erp_exports WHERE doc_no IS NOT NULL AND order_id IS NOT NULL)
    GROUP BY order_id),
fitting AS (
    SELECT d.doc_no, o.order_id, o.first_order_date
    FROM first_rows d JOIN free_orders o ON o.amount = d.erp_amount AND o.first_order_date <= d.doc_ts
    WHERE d.order_id IS NULL AND o.amount > 0
    QUALIFY row_number() OVER (PARTITION BY d.doc_no ORDER BY o.first_order_date DESC, o.order_id) = 1)
SELECT d.doc_no, d.doc_ts, d.erp_amount, f.order_id AS suggested_order_id,
       CAST(floor(epoch(d.doc_ts - f.first_order_date) / 3600) AS BIGINT) AS hours_apart
FROM first_rows d LEFT JOIN fitting f ON f.doc_no = d.doc_no
WHERE d.order_id IS NULL
