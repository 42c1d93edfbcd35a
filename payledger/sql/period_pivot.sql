-- April-June 2025 entries per document, one zero-filled column per month and kind.
WITH entries AS (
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
docs AS (SELECT DISTINCT doc_no FROM erp_exports WHERE doc_no IS NOT NULL)
SELECT d.doc_no,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-04-01' AND e.kind = 'accrual'), 0) AS DECIMAL(18,2)) AS y2025_04_accrual,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-04-01' AND e.kind = 'return'), 0) AS DECIMAL(18,2)) AS y2025_04_return,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-04-01' AND e.kind = 'points'), 0) AS DECIMAL(18,2)) AS y2025_04_points,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-05-01' AND e.kind = 'accrual'), 0) AS DECIMAL(18,2)) AS y2025_05_accrual,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-05-01' AND e.kind = 'return'), 0) AS DECIMAL(18,2)) AS y2025_05_return,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-05-01' AND e.kind = 'points'), 0) AS DECIMAL(18,2)) AS y2025_05_points,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-06-01' AND e.kind = 'accrual'), 0) AS DECIMAL(18,2)) AS y2025_06_accrual,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-06-01' AND e.kind = 'return'), 0) AS DECIMAL(18,2)) AS y2025_06_return,
       CAST(coalesce(sum(e.amount) FILTER (WHERE e.period = DATE '2025-06-01' AND e.kind = 'points'), 0) AS DECIMAL(18,2)) AS y2025_06_points
FROM docs d LEFT JOIN entries e ON d.doc_no = e.doc_no
GROUP BY d.doc_no
