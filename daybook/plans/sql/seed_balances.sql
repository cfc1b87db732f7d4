-- Opening balances of 2017-12-31: snapshot rows converted at the rate of
-- their own currency on that date (latest start wins, default 1).
WITH snap AS (
    SELECT row_number() OVER () AS rid, * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
),
rate AS (
    SELECT s.rid, arg_max_null(r.reduced_cource, r.data_actual_date) AS rate
      FROM snap s JOIN md_exchange_rate_d r
        ON r.currency_rk = s.currency_rk
       AND s.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY s.rid
)
SELECT s.on_date, s.account_rk, s.balance_out,
       CAST(s.balance_out * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
  FROM snap s LEFT JOIN rate r USING (rid)
