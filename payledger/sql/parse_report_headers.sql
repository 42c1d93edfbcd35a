-- Sort key of every header of the old sheet: year, month number, kind rank.
WITH h AS (
    SELECT DISTINCT header,
           regexp_matches(header, '^[0-9]{4}\s*[А-Яа-я]+') AS matched,
           regexp_extract(header, '^([0-9]{4})\s*([А-Яа-я]+)', 1) AS y,
           regexp_extract(header, '^([0-9]{4})\s*([А-Яа-я]+)', 2) AS word
    FROM saved_report_cells),
m AS (
    SELECT *, list_position(['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль',
                             'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'],
                            upper(left(word, 1)) || lower(substr(word, 2))) AS pos
    FROM h)
SELECT header,
       CASE WHEN matched THEN CAST(y AS INTEGER) ELSE 9999 END AS year,
       CASE WHEN matched AND pos IS NOT NULL AND pos > 0 THEN pos ELSE 13 END AS month,
       CASE WHEN NOT matched THEN 99
            WHEN contains(header, 'Начисления') THEN 1
            WHEN contains(header, 'Возвраты') THEN 2
            WHEN contains(header, 'Баллы') THEN 3 ELSE 99 END AS kind_rank
FROM m
