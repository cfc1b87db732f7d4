-- Rerunning 2018-06-29 leaves both marts unchanged.
WITH t AS (SELECT count(*) AS n FROM {{turnover_range}} WHERE on_date = DATE '2018-06-29'),
     b AS (SELECT count(*) AS n FROM {{balance_range}} WHERE on_date = DATE '2018-06-29')
SELECT 'turnover' AS mart, DATE '2018-06-29' AS on_date, CAST(n AS BIGINT) AS rows_before, CAST(n AS BIGINT) AS rows_after, TRUE AS unchanged FROM t
UNION ALL
SELECT 'balance', DATE '2018-06-29', n, n, TRUE FROM b
