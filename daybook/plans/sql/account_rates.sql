-- Rate of each account active on 2018-06-29 (latest version, latest rate row).
WITH acc AS (
    SELECT account_rk, arg_max_null(currency_rk, data_actual_date) AS currency_rk
      FROM md_account_d
     WHERE DATE '2018-06-29' BETWEEN data_actual_date AND data_actual_end_date
     GROUP BY account_rk
),
rate AS (
    SELECT currency_rk, arg_max_null(reduced_cource, data_actual_date) AS rate
      FROM md_exchange_rate_d
     WHERE DATE '2018-06-29' BETWEEN data_actual_date AND COALESCE(data_actual_end_date, DATE '9999-12-31')
     GROUP BY currency_rk
)
SELECT a.account_rk, a.currency_rk,
       CAST(COALESCE(r.rate, 1) AS DECIMAL(14,8)) AS rate,
       r.rate IS NOT NULL AS has_rate
  FROM acc a LEFT JOIN rate r USING (currency_rk)
