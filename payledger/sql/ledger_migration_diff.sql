-- Old sheet's accruals and returns against the first run's entries, where they differ.
WITH saved_cells AS (
    SELECT sheet_row, cell_value,
           regexp_extract(header, '^([0-9]{4}) ([А-Яа-я]+) (Начисления|Возвраты|Баллы)$', 1) AS y,
           regexp_extract(header, '^([0-9]{4}) ([А-Яа-я]+) (Начисления|Возвраты|Баллы)$', 2) AS word,
           regexp_extract(header, '^([0-9]{4}) ([А-Яа-я]+) (Начисления|Возвраты|Баллы)$', 3) AS kind_word
    FROM saved_report_cells
    WHERE regexp_full_match(header, '[0-9]{4} [А-Яа-я]+ (Начисления|Возвраты|Баллы)')),
positioned AS (
    SELECT *, list_position(['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль',
                             'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'],
                            upper(left(word, 1)) || lower(substr(word, 2))) AS pos
    FROM saved_cells),
saved_all AS (
    SELECT p.sheet_row, n.cell_value AS doc_no, make_date(CAST(y AS INTEGER), pos, 1) AS period,
           CASE kind_word WHEN 'Начисления' THEN 'accrual' WHEN 'Возвраты' THEN 'return' ELSE 'points' END AS kind,
           CASE WHEN regexp_full_match(p.cell_value, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(p.cell_value AS DECIMAL(18,2)) ELSE 0 END AS amount
    FROM positioned p
    LEFT JOIN saved_report_cells n ON n.sheet_row = p.sheet_row AND n.header = 'Номер'
    WHERE pos IS NOT NULL AND pos > 0),
periods AS (SELECT DISTINCT period FROM saved_all),
saved_docs AS (SELECT DISTINCT cell_value AS doc_no FROM saved_report_cells
               WHERE header = 'Номер' AND cell_value IS NOT NULL),
saved AS (
    SELECT doc_no, period, kind, sum(amount) AS saved_amount FROM saved_all
    WHERE kind IN ('accrual', 'return')
      AND sheet_row IN (SELECT min(sheet_row) FROM saved_report_cells
                        WHERE header = 'Номер' AND cell_value IS NOT NULL GROUP BY cell_value)
    GROUP BY ALL),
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
recomputed AS (
    SELECT doc_no, period, kind, amount AS recomputed_amount FROM entries
    WHERE kind IN ('accrual', 'return')
      AND doc_no IN (SELECT doc_no FROM saved_docs) AND period IN (SELECT period FROM periods)),
both_sides AS (
    SELECT coalesce(s.doc_no, r.doc_no) AS doc_no, coalesce(s.period, r.period) AS period,
           coalesce(s.kind, r.kind) AS kind,
           CAST(coalesce(s.saved_amount, 0) AS DECIMAL(18,2)) AS saved_amount,
           CAST(coalesce(r.recomputed_amount, 0) AS DECIMAL(18,2)) AS recomputed_amount
    FROM saved s FULL OUTER JOIN recomputed r
      ON s.doc_no = r.doc_no AND s.period = r.period AND s.kind = r.kind)
SELECT doc_no, period, kind, saved_amount, recomputed_amount,
       CAST(saved_amount - recomputed_amount AS DECIMAL(18,2)) AS diff
FROM both_sides WHERE saved_amount <> recomputed_amount
