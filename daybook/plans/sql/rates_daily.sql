-- One rate per currency of the rate table and day of 2018, NULL when none covers.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) g(d)
),
cal AS (
    SELECT d.on_date, c.currency_rk FROM days d, (SELECT DISTINCT currency_rk FROM md_exchange_rate_d) c
),
cover AS (
    SELECT c.on_date, c.currency_rk,
           arg_max_null(r.reduced_cource, r.data_actual_date) AS reduced_cource,
           max(r.data_actual_date) AS source_date
      FROM cal c JOIN md_exchange_rate_d r
        ON r.currency_rk = c.currency_rk
       AND c.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY c.on_date, c.currency_rk
)
SELECT c.on_date, c.currency_rk, v.reduced_cource, v.source_date
  FROM cal c LEFT JOIN cover v USING (on_date, currency_rk)
