-- Per booked payout batch: paid, booked for its period, and orders no document carries.
WITH choice AS (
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
        SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY bank_order_id ORDER BY row_seq) = 1),
    batches AS (
        SELECT bank_order_id, bank_order_date, row_seq AS first_row_seq,
               CAST(date_trunc('month', bank_order_date - INTERVAL 1 MONTH) AS DATE) AS settlement_period
        FROM first_named WHERE bank_order_date IS NOT NULL),
    chosen AS (
        SELECT settlement_period,
               arg_max(bank_order_id, first_row_seq) AS bank_order_id,
               arg_max(bank_order_date, first_row_seq) AS bank_order_date,
               count(*) AS batches_in_period
        FROM batches GROUP BY settlement_period)
    SELECT c.settlement_period, c.bank_order_id, c.bank_order_date, c.batches_in_period,
           coalesce((SELECT list(b.bank_order_id ORDER BY b.bank_order_id) FROM batches b
                     WHERE b.settlement_period = c.settlement_period
                       AND b.bank_order_id <> c.bank_order_id), []) AS ignored_batches
    FROM chosen c),
entries AS (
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
    sums AS (
        SELECT s.order_id, c.settlement_period AS period,
               CASE s.report_member WHEN 'netting_report_accruals.csv' THEN 'accrual'
                                    WHEN 'netting_report_returns_and_compensations.csv' THEN 'return' END AS kind,
               sum(s.transaction_sum) AS amount
        FROM settlement_transactions s
        JOIN batches b ON s.bank_order_id = b.bank_order_id
        JOIN chosen c ON c.bank_order_id = b.bank_order_id AND c.settlement_period = b.settlement_period
        WHERE s.order_id IS NOT NULL
        GROUP BY ALL),
    money AS (
        SELECT d.doc_no, s.period, s.kind, s.amount
        FROM docs d JOIN sums s ON d.order_id = s.order_id
        WHERE s.kind IS NOT NULL),
    points AS (
        SELECT d.doc_no, DATE '2025-11-01' AS period, 'points' AS kind, r.points AS amount
        FROM docs d JOIN rollup r ON d.order_id = r.order_id
        WHERE month(d.doc_ts) = 11)
    SELECT doc_no, period, kind, CAST(amount AS DECIMAL(18,2)) AS amount
    FROM (SELECT * FROM money UNION ALL SELECT * FROM points)
    WHERE amount IS NOT NULL AND amount <> 0),
doc_orders AS (
    SELECT DISTINCT order_id FROM (
        SELECT order_id FROM erp_exports WHERE doc_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1)
    WHERE order_id IS NOT NULL),
paid AS (
    SELECT s.bank_order_id, sum(s.transaction_sum) AS batch_total,
           count(DISTINCT s.order_id) FILTER (WHERE s.order_id NOT IN (SELECT order_id FROM doc_orders))
               AS unbooked_orders
    FROM settlement_transactions s
    WHERE s.order_id IS NOT NULL AND s.bank_order_id IN (SELECT bank_order_id FROM choice)
    GROUP BY s.bank_order_id),
booked AS (
    SELECT period, sum(amount) AS booked_total, count(DISTINCT doc_no) AS n_docs_booked
    FROM entries WHERE kind IN ('accrual', 'return') GROUP BY period)
SELECT c.bank_order_id, c.settlement_period,
       CAST(coalesce(p.batch_total, 0) AS DECIMAL(18,2)) AS batch_total,
       CAST(coalesce(b.booked_total, 0) AS DECIMAL(18,2)) AS booked_total,
       coalesce(b.n_docs_booked, 0) AS n_docs_booked,
       coalesce(p.unbooked_orders, 0) AS unbooked_orders
FROM choice c
LEFT JOIN paid p ON c.bank_order_id = p.bank_order_id
LEFT JOIN booked b ON c.settlement_period = b.period
