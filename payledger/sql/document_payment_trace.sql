-- Netting rows of the booked payout batches behind each first-run document.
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
docs AS (
    SELECT doc_no, order_id FROM erp_exports WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1)
SELECT d.doc_no, d.order_id, s.bank_order_id, c.settlement_period AS period,
       CASE s.report_member WHEN 'netting_report_accruals.csv' THEN 'accrual' ELSE 'return' END AS kind,
       s.transaction_type, s.transaction_sum AS amount, s.transaction_ts
FROM docs d
JOIN settlement_transactions s ON d.order_id = s.order_id
JOIN choice c ON s.bank_order_id = c.bank_order_id
WHERE s.report_member IN ('netting_report_accruals.csv', 'netting_report_returns_and_compensations.csv')
