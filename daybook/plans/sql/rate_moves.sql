-- Day-over-day rate changes per currency in 2018, in percent.
WITH d AS (SELECT * FROM {{rates_daily}}),
p AS (
    SELECT on_date, currency_rk, reduced_cource AS rate,
           lag(reduced_cource) OVER (PARTITION BY currency_rk ORDER BY on_date) AS prev_rate
      FROM d
)
SELECT on_date, currency_rk, prev_rate, rate,
       CAST((rate - prev_rate) AS DOUBLE) / CAST(prev_rate AS DOUBLE) * 100 AS change_pct
  FROM p WHERE rate IS NOT NULL AND prev_rate IS NOT NULL AND rate <> prev_rate
