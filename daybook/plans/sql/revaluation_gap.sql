-- Year-end rouble balance at the day's rate against the stored one.
WITH r AS (
    SELECT currency_rk, arg_max_null(reduced_cource, data_actual_date) AS rate
      FROM md_exchange_rate_d
     WHERE DATE '2018-12-31' BETWEEN data_actual_date AND COALESCE(data_actual_end_date, DATE '9999-12-31')
     GROUP BY currency_rk
)
SELECT b.account_rk, b.currency_rk, b.balance_out, b.balance_out_rub,
       CAST(COALESCE(r.rate, 1) AS DECIMAL(14,8)) AS rate,
       CAST(b.balance_out * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS revalued_rub,
       CAST(CAST(b.balance_out * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) - b.balance_out_rub AS DECIMAL(24,8)) AS gap
  FROM {{_balance_chains}} b LEFT JOIN r USING (currency_rk)
 WHERE b.on_date = DATE '2018-12-31'
