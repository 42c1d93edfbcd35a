-- Orders whose lines carry two or more distinct normalised statuses.
WITH norm AS (
    SELECT order_id, upper(regexp_replace(offer_status, '^\s+|\s+$', '', 'g')) AS status
    FROM offer_transactions WHERE order_id IS NOT NULL),
sets AS (
    SELECT order_id, list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL) AS statuses
    FROM norm GROUP BY order_id),
firsts AS (
    SELECT order_id,
           arg_min(offer_status, line_seq) FILTER (WHERE offer_status IS NOT NULL) AS first_status,
           count(*) AS n_lines
    FROM offer_transactions WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT s.order_id, s.statuses, f.first_status, f.n_lines
FROM sets s JOIN firsts f ON s.order_id = f.order_id
WHERE len(s.statuses) >= 2
