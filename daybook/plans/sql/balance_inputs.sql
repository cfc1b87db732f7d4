-- Inputs of the balance step of 2018-02-01.
WITH prev_snap AS (
    SELECT row_number() OVER () AS rid, * FROM ft_balance_f WHERE on_date = DATE '2018-01-31'
),
prev_rate AS (
    SELECT s.rid, arg_max_null(r.reduced_cource, r.data_actual_date) AS rate
      FROM prev_snap s JOIN md_exchange_rate_d r
        ON r.currency_rk = s.currency_rk
       AND s.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY s.rid
),
prev AS (
    SELECT s.account_rk, s.balance_out,
           CAST(s.balance_out * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
      FROM prev_snap s LEFT JOIN prev_rate r USING (rid)
),
turn AS (
    SELECT account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
      FROM {{_turnover_0201}}
),
acc AS (
    SELECT account_rk, arg_max_null(char_type, data_actual_date) AS char_type
      FROM md_account_d
     WHERE DATE '2018-02-01' BETWEEN data_actual_date AND data_actual_end_date
     GROUP BY account_rk
)
SELECT a.account_rk, a.char_type, p.balance_out AS prev_balance_out, p.balance_out_rub AS prev_balance_out_rub,
       t.credit_amount, t.credit_amount_rub, t.debet_amount, t.debet_amount_rub
  FROM acc a LEFT JOIN prev p USING (account_rk) LEFT JOIN turn t USING (account_rk)
