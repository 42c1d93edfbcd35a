-- Documents whose whole-rouble ERP amount differs from the rounded billed amount.
WITH docs AS (
    SELECT doc_no, order_id, CAST(round_even(amount, 0) AS DECIMAL(18,2)) AS erp_amount
    FROM erp_exports WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1),
billed AS (
    SELECT order_id, CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS marketplace_amount
    FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT d.doc_no, d.order_id, d.erp_amount, b.marketplace_amount,
       CAST(d.erp_amount - round_even(b.marketplace_amount, 0) AS DECIMAL(18,2)) AS difference
FROM docs d JOIN billed b ON d.order_id = b.order_id
WHERE d.erp_amount IS NOT NULL AND d.erp_amount <> round_even(b.marketplace_amount, 0)
