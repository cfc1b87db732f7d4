-- Net daily change by account type for the 2018 turnover rows.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(0 AS DECIMAL(23,8)) AS debet_amount
      FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), debet_amount
      FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
),
totals AS (
    SELECT on_date, account_rk,
           CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
           CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount
      FROM legs GROUP BY on_date, account_rk
),
ver AS (
    SELECT t.on_date, t.account_rk,
           arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk,
           arg_max_null(a.char_type, a.data_actual_date) AS char_type
      FROM totals t JOIN md_account_d a
        ON a.account_rk = t.account_rk
       AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY t.on_date, t.account_rk
),
rate AS (
    SELECT c.on_date, c.account_rk, arg_max_null(r.reduced_cource, r.data_actual_date) AS rate
      FROM ver c JOIN md_exchange_rate_d r
        ON r.currency_rk = c.currency_rk
       AND c.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY c.on_date, c.account_rk
),
tr AS (
    SELECT t.on_date, t.account_rk, v.char_type, t.credit_amount, t.debet_amount,
           CAST(t.credit_amount * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
           CAST(t.debet_amount * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
      FROM totals t LEFT JOIN ver v USING (on_date, account_rk) LEFT JOIN rate r USING (on_date, account_rk)
)
SELECT on_date, account_rk, char_type,
       CAST(CASE char_type
            WHEN chr(1040) THEN COALESCE(debet_amount, 0) - COALESCE(credit_amount, 0)
            WHEN chr(1055) THEN COALESCE(credit_amount, 0) - COALESCE(debet_amount, 0) END AS DECIMAL(24,8)) AS movement,
       CAST(CASE char_type
            WHEN chr(1040) THEN COALESCE(debet_amount_rub, 0) - COALESCE(credit_amount_rub, 0)
            WHEN chr(1055) THEN COALESCE(credit_amount_rub, 0) - COALESCE(debet_amount_rub, 0) END AS DECIMAL(24,8)) AS movement_rub
  FROM tr
