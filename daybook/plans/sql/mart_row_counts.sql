-- Rows per date of the stored marts from the seed date to 2018-12-31.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2017-12-31', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) g(d)
),
t AS (SELECT on_date, count(*) AS n FROM {{turnover_range}} GROUP BY 1),
b AS (
    SELECT on_date, count(*) AS n FROM (
        SELECT on_date FROM {{balance_range}}
        UNION ALL SELECT on_date FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
    ) GROUP BY 1
)
SELECT d.on_date, CAST(COALESCE(t.n, 0) AS BIGINT) AS turnover_rows, CAST(COALESCE(b.n, 0) AS BIGINT) AS balance_rows
  FROM days d LEFT JOIN t USING (on_date) LEFT JOIN b USING (on_date)
