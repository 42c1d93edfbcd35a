-- Two monthly runs: all exports up to May 2025 (run 1), then June 2025 on run 1's ledger.
WITH rows_all AS (
    SELECT row_seq, doc_no, strptime(doc_date, '%d.%m.%Y %H:%M:%S') AS doc_ts, order_id,
           CAST(round_even(amount, 0) AS DECIMAL(18,2)) AS erp_amount, author,
           CAST(strptime(regexp_extract(export_file, '(\d{4}-\d{2})', 1), '%Y-%m') AS DATE) AS export_month
    FROM erp_exports WHERE doc_no IS NOT NULL),
rows1 AS (SELECT * FROM rows_all WHERE export_month <= DATE '2025-05-01'),
rows_new AS (SELECT * FROM rows_all WHERE export_month = DATE '2025-06-01'),
lines1 AS (
    SELECT * FROM offer_transactions
    WHERE campaign_id IN (21870441, 104552309) AND order_id IS NOT NULL
      AND CAST(order_date AS DATE) BETWEEN DATE '2025-02-28' AND DATE '2025-05-31'),
lines2 AS (
    SELECT * FROM offer_transactions
    WHERE campaign_id IN (21870441, 104552309) AND order_id IS NOT NULL
      AND CAST(order_date AS DATE) BETWEEN DATE '2025-03-30' AND DATE '2025-06-30'),
rollup1 AS (
    SELECT order_id,
           CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS marketplace_amount,
           CAST(coalesce(sum(netting_amount), 0) AS DECIMAL(18,2)) AS points,
           arg_min(offer_status, line_seq) FILTER (WHERE offer_status IS NOT NULL) AS order_status,
           arg_min(bank_order_id, line_seq) FILTER (WHERE bank_order_id IS NOT NULL) AS bank_order_id,
           CAST(strptime(arg_min(bank_order_date, line_seq) FILTER (WHERE bank_order_date IS NOT NULL),
                         '%d.%m.%Y') AS DATE) AS bank_order_date
    FROM lines1 GROUP BY order_id),
rollup2 AS (
    SELECT order_id,
           CAST(coalesce(sum(delivered_or_returned * billing_price), 0) AS DECIMAL(18,2)) AS marketplace_amount,
           CAST(coalesce(sum(netting_amount), 0) AS DECIMAL(18,2)) AS points,
           arg_min(offer_status, line_seq) FILTER (WHERE offer_status IS NOT NULL) AS order_status,
           arg_min(bank_order_id, line_seq) FILTER (WHERE bank_order_id IS NOT NULL) AS bank_order_id,
           CAST(strptime(arg_min(bank_order_date, line_seq) FILTER (WHERE bank_order_date IS NOT NULL),
                         '%d.%m.%Y') AS DATE) AS bank_order_date
    FROM lines2 GROUP BY order_id),
kinded AS (
    SELECT bank_order_id, order_id, transaction_sum,
           CASE report_member WHEN 'netting_report_accruals.csv' THEN 'accrual'
                              WHEN 'netting_report_returns_and_compensations.csv' THEN 'return' END AS kind
    FROM settlement_transactions WHERE order_id IS NOT NULL),
-- Run 1
docs1 AS (SELECT * FROM rows1 QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY row_seq) = 1),
first1 AS (
    SELECT r.row_seq, ro.bank_order_id, ro.bank_order_date
    FROM rows1 r JOIN rollup1 ro ON r.order_id = ro.order_id
    WHERE ro.bank_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ro.bank_order_id ORDER BY r.row_seq) = 1),
chosen1 AS (
    SELECT CAST(date_trunc('month', bank_order_date - INTERVAL 1 MONTH) AS DATE) AS period, bank_order_id
    FROM first1 WHERE bank_order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_trunc('month', bank_order_date - INTERVAL 1 MONTH)
                               ORDER BY row_seq DESC) = 1),
entries1 AS (
    SELECT d.doc_no, c.period, k.kind, sum(k.transaction_sum) AS amount
    FROM docs1 d JOIN kinded k ON d.order_id = k.order_id
    JOIN chosen1 c ON k.bank_order_id = c.bank_order_id
    WHERE k.kind IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT d.doc_no, DATE '2025-05-01', 'points', r.points
    FROM docs1 d JOIN rollup1 r ON d.order_id = r.order_id WHERE month(d.doc_ts) = 5),
mgr1 AS (
    SELECT d.order_id, count(*) FILTER (WHERE ar.role = 'manager') AS n
    FROM docs1 d LEFT JOIN author_roles ar ON d.author = ar.author
    WHERE d.order_id IS NOT NULL GROUP BY d.order_id),
state1 AS (
    SELECT d.*, r.marketplace_amount AS stored_amount,
           CASE WHEN ar.role = 'integration' AND coalesce(m.n, 0) > 0 THEN 'Отменен'
                ELSE r.order_status END AS stored_status
    FROM docs1 d LEFT JOIN rollup1 r ON d.order_id = r.order_id
    LEFT JOIN mgr1 m ON d.order_id = m.order_id
    LEFT JOIN author_roles ar ON d.author = ar.author),
-- Run 2
cand AS (
    SELECT doc_no, doc_ts, order_id, erp_amount, author, row_seq, 1 AS run_no, stored_amount, stored_status
    FROM state1
    UNION ALL
    SELECT doc_no, doc_ts, order_id, erp_amount, author, row_seq, 2, NULL, NULL FROM rows_new),
docs2 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY run_no, row_seq) = 1),
first2 AS (
    SELECT c.run_no, c.row_seq, ro.bank_order_id, ro.bank_order_date
    FROM cand c JOIN rollup2 ro ON c.order_id = ro.order_id
    WHERE ro.bank_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ro.bank_order_id ORDER BY c.run_no, c.row_seq) = 1),
chosen2 AS (
    SELECT CAST(date_trunc('month', bank_order_date - INTERVAL 1 MONTH) AS DATE) AS period, bank_order_id
    FROM first2 WHERE bank_order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_trunc('month', bank_order_date - INTERVAL 1 MONTH)
                               ORDER BY run_no DESC, row_seq DESC) = 1),
new2 AS (
    SELECT d.doc_no, c.period, k.kind, sum(k.transaction_sum) AS amount
    FROM docs2 d JOIN kinded k ON d.order_id = k.order_id
    JOIN chosen2 c ON k.bank_order_id = c.bank_order_id
    WHERE k.kind IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT d.doc_no, DATE '2025-06-01', 'points', r.points
    FROM docs2 d JOIN rollup2 r ON d.order_id = r.order_id WHERE month(d.doc_ts) = 6),
touched2 AS (
    SELECT DISTINCT period, k AS kind FROM chosen2, (VALUES ('accrual'), ('return')) t(k)
    UNION ALL SELECT DATE '2025-06-01', 'points'),
entries2 AS (
    SELECT * FROM entries1 e
    WHERE NOT EXISTS (SELECT 1 FROM touched2 t WHERE t.period = e.period AND t.kind = e.kind)
    UNION ALL SELECT * FROM new2),
totals2 AS (SELECT doc_no, sum(amount) AS total FROM entries2 GROUP BY doc_no),
mgr2 AS (
    SELECT d.order_id, count(*) FILTER (WHERE ar.role = 'manager') AS n
    FROM docs2 d LEFT JOIN author_roles ar ON d.author = ar.author
    WHERE d.order_id IS NOT NULL GROUP BY d.order_id),
judged AS (
    SELECT d.doc_no, d.doc_ts, CAST(month(d.doc_ts) AS INTEGER) AS report_month, d.order_id, d.erp_amount,
           coalesce(r.marketplace_amount, d.stored_amount) AS marketplace_amount,
           CASE WHEN ar.role = 'integration' AND coalesce(m.n, 0) > 0 THEN 'Отменен'
                ELSE coalesce(r.order_status, d.stored_status) END AS order_status,
           CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total_settled, d.author
    FROM docs2 d LEFT JOIN rollup2 r ON d.order_id = r.order_id
    LEFT JOIN totals2 t ON d.doc_no = t.doc_no
    LEFT JOIN mgr2 m ON d.order_id = m.order_id
    LEFT JOIN author_roles ar ON d.author = ar.author)
SELECT doc_no, doc_ts, report_month, order_id, erp_amount, marketplace_amount, order_status,
       total_settled,
       CASE WHEN marketplace_amount IS NULL THEN '-'
            WHEN total_settled = marketplace_amount THEN 'ок'
            WHEN total_settled > marketplace_amount THEN 'перевели больше'
            ELSE 'перевели меньше' END AS verdict,
       author
FROM judged
