-- Days of 2018 on which a foreign currency has no rate.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) g(d)
),
acc AS (
    SELECT d.on_date, a.account_rk,
           arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk,
           arg_max_null(a.currency_code, a.data_actual_date) AS currency_code
      FROM days d JOIN md_account_d a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY 1, 2
),
f AS (
    SELECT on_date, currency_rk, count(*) AS accounts FROM acc
     WHERE currency_code IS NULL OR currency_code NOT IN ('643', '810') GROUP BY 1, 2
),
r AS (
    SELECT f.on_date, f.currency_rk, count(r.currency_rk) AS covering,
           count(r.reduced_cource) AS rates
      FROM f LEFT JOIN md_exchange_rate_d r
        ON r.currency_rk = f.currency_rk
       AND f.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY 1, 2
)
SELECT f.on_date, f.currency_rk, CASE WHEN r.covering = 0 THEN 'no_row' ELSE 'null_rate' END AS reason,
       CAST(f.accounts AS BIGINT) AS accounts
  FROM f JOIN r USING (on_date, currency_rk)
 WHERE r.rates = 0
