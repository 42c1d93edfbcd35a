-- Settlement money for orders that no ERP document names.
SELECT s.order_id, count(*) AS n_rows,
       CAST(coalesce(sum(s.transaction_sum), 0) AS DECIMAL(18,2)) AS total,
       count(DISTINCT s.bank_order_id) AS n_batches,
       s.order_id IN (SELECT order_id FROM offer_transactions WHERE order_id IS NOT NULL) AS in_lines
FROM settlement_transactions s
WHERE s.order_id IS NOT NULL
  AND s.order_id NOT IN (SELECT order_id FROM erp_exports WHERE doc_no IS NOT NULL AND order_id IS NOT NULL)
GROUP BY s.order_id
