-- What explains the gap between billed and settled for each first-run document.
WITH doc_rows AS (
    SELECT row_seq, doc_no, strptime(doc_date, '%d.%m.%Y %H:%M:%S') AS doc_ts, order_id,
           CAST(round_even(amount, 0) AS DECIMAL(18,2)) AS erp_amount, author
    FROM erp_exports WHERE doc_no IS NOT NULL),
docs AS (
    SELECT * FROM doc_rows QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1),
lines AS (
    SELECT order_id, line_seq, offer_status, bank_order_id,
           CAST(strptime(bank_order_date, '%d.%m.%Y') AS DATE) AS bank_order_date,
           delivered_or_returned * billing_price AS amt, netting_amount
    FROM offer_transactions WHERE order_id IS NOT NULL),
rollup AS (
    SELECT order_id,
           CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS marketplace_amount,
           CAST(coalesce(sum(netting_amount), 0) AS DECIMAL(18,2)) AS points,
           arg_min(offer_status, line_seq) FILTER (WHERE offer_status IS NOT NULL) AS order_status,
           arg_min(bank_order_id, line_seq) FILTER (WHERE bank_order_id IS NOT NULL) AS bank_order_id,
           arg_min(bank_order_date, line_seq) FILTER (WHERE bank_order_date IS NOT NULL) AS bank_order_date
    FROM lines GROUP BY order_id),
named AS (
    SELECT d.row_seq, r.bank_order_id, r.bank_order_date
    FROM doc_rows d JOIN rollup r ON d.order_id = r.order_id
    WHERE r.bank_order_id IS NOT NULL),
first_named AS (
    SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY bank_order_id ORDER BY row_seq) = 1),
batches AS (
    SELECT bank_order_id, row_seq AS first_row_seq,
           CAST(date_trunc('month', bank_order_date - INTERVAL 1 MONTH) AS DATE) AS settlement_period
    FROM first_named WHERE bank_order_date IS NOT NULL),
chosen AS (
    SELECT settlement_period, arg_max(bank_order_id, first_row_seq) AS bank_order_id
    FROM batches GROUP BY settlement_period),
status_lines AS (
    SELECT order_id, delivered_or_returned * billing_price AS amt, netting_amount,
           coalesce(upper(regexp_replace(offer_status, '^\s+|\s+$', '', 'g')), '') = 'RETURNED' AS returned
    FROM offer_transactions WHERE order_id IS NOT NULL),
goods AS (
    SELECT order_id, sum(amt) FILTER (WHERE returned) AS returned_goods, sum(netting_amount) FILTER (WHERE NOT returned) AS points
    FROM status_lines GROUP BY order_id),
money AS (
    SELECT order_id,
           sum(transaction_sum) FILTER (WHERE c.bank_order_id IS NOT NULL) AS booked,
           sum(transaction_sum) FILTER (WHERE b.bank_order_id IS NOT NULL AND c.bank_order_id IS NULL) AS ignored_batches,
           sum(transaction_sum) FILTER (WHERE b.bank_order_id IS NULL) AS undiscovered_batches,
           sum(transaction_sum) FILTER (WHERE transaction_type IN ('compensation', 'storage_charge')) AS charges
    FROM settlement_transactions s
    LEFT JOIN batches b ON b.bank_order_id = s.bank_order_id
    LEFT JOIN chosen c ON c.bank_order_id = s.bank_order_id
    WHERE order_id IS NOT NULL GROUP BY order_id),
judged AS (
    SELECT d.doc_no, d.order_id, r.marketplace_amount,
           CASE WHEN month(d.doc_ts) = 11 THEN coalesce(r.points, 0) ELSE 0 END AS booked_points, coalesce(m.booked, 0) AS booked,
           coalesce(m.ignored_batches, 0) AS ignored_batches, coalesce(m.undiscovered_batches, 0) AS undiscovered_batches,
           coalesce(g.returned_goods, 0) AS returned_goods, coalesce(g.points, 0) AS order_points, coalesce(m.charges, 0) AS charges
    FROM docs d LEFT JOIN rollup r ON r.order_id = d.order_id LEFT JOIN money m ON m.order_id = d.order_id
    LEFT JOIN goods g ON g.order_id = d.order_id
    WHERE r.marketplace_amount IS NOT NULL)
SELECT doc_no, order_id, marketplace_amount - booked - booked_points AS gap, ignored_batches, undiscovered_batches, returned_goods,
       order_points - booked_points AS points, -charges AS charges,
       marketplace_amount - booked - ignored_batches - undiscovered_batches - returned_goods - order_points + charges AS unexplained
FROM judged WHERE marketplace_amount <> booked + booked_points
