-- Period report by ledger account for every month of 2018.
WITH periods AS (
    SELECT CAST(m AS DATE) AS from_date, CAST(last_day(m) AS DATE) AS to_date, CAST(m AS DATE) - 1 AS before
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-12-01', INTERVAL 1 MONTH) g(m)
),
{{raw:_f101_body}}
