-- Orders with a document that were paid less than billed, over all payout batches.
WITH lines AS (
    SELECT DISTINCT line_seq, order_id, delivered_or_returned * billing_price AS amount, netting_amount
    FROM offer_transactions
    WHERE order_id IS NOT NULL
      AND coalesce(upper(regexp_replace(offer_status, '^\s+|\s+$', '', 'g')), '') <> 'RETURNED'),
billed AS (
    SELECT order_id, coalesce(sum(amount), 0) AS billed, coalesce(sum(netting_amount), 0) AS points
    FROM lines GROUP BY order_id),
orders AS (SELECT DISTINCT order_id FROM offer_transactions WHERE order_id IS NOT NULL),
paid AS (
    SELECT order_id, coalesce(sum(transaction_sum), 0) AS paid
    FROM (SELECT DISTINCT * FROM settlement_transactions)
    WHERE coalesce(transaction_type, '') NOT IN ('compensation', 'storage_charge') GROUP BY order_id),
docs AS (
    SELECT order_id, list_sort(list(DISTINCT doc_no)) AS doc_nos
    FROM erp_exports WHERE doc_no IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id),
claims AS (
    SELECT o.order_id, d.doc_nos, coalesce(b.billed, 0) AS billed, coalesce(p.paid, 0) AS paid, coalesce(b.points, 0) AS points
    FROM orders o JOIN docs d ON d.order_id = o.order_id
    LEFT JOIN billed b ON b.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id)
SELECT *, billed - paid - points AS claim FROM claims WHERE billed - paid - points > 0
