-- Audit rows appended by storing turnover for 2018-06-27 to 2018-06-29.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2018-06-27', TIMESTAMP '2018-06-29', INTERVAL 1 DAY) g(d)
),
t AS (SELECT on_date, count(*) AS n FROM {{turnover_range}} GROUP BY 1)
SELECT 'fill_account_turnover_f' AS process, 'dm.dm_account_turnover_f' AS object_name, 'START' AS event,
       d.on_date, CAST(NULL AS BIGINT) AS rows_affected, CAST(NULL AS BOOLEAN) AS parent_ok
  FROM days d
UNION ALL
SELECT 'fill_account_turnover_f', 'dm.dm_account_turnover_f', 'END', d.on_date, CAST(COALESCE(t.n, 0) AS BIGINT), TRUE
  FROM days d LEFT JOIN t USING (on_date)
