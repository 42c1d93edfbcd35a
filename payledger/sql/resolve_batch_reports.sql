-- Discovered payout batches with their known netting report and request key.
WITH rollup AS (
    SELECT order_id,
           arg_min(bank_order_id, line_seq) FILTER (WHERE bank_order_id IS NOT NULL) AS bank_order_id,
           CAST(strptime(arg_min(bank_order_date, line_seq) FILTER (WHERE bank_order_date IS NOT NULL),
                         '%d.%m.%Y') AS DATE) AS bank_order_date
    FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id),
named AS (
    SELECT e.row_seq, r.bank_order_id, r.bank_order_date
    FROM erp_exports e JOIN rollup r ON e.order_id = r.order_id
    WHERE e.doc_no IS NOT NULL AND r.bank_order_id IS NOT NULL),
first_named AS (
    SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY bank_order_id ORDER BY row_seq) = 1)
SELECT f.bank_order_id, f.bank_order_date, m.report_id, m.report_id IS NULL AS pending,
       CAST(f.bank_order_id AS VARCHAR) AS request_id,
       strftime(f.bank_order_date, '%Y-%m-%dT%H:%M:%SZ') AS request_date
FROM first_named f LEFT JOIN report_manifest m ON f.bank_order_id = m.bank_order_id
WHERE f.bank_order_date IS NOT NULL
