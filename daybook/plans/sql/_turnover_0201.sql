-- Turnover of 2018-02-01 per account.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(0 AS DECIMAL(23,8)) AS debet_amount
      FROM ft_posting_f WHERE oper_date = DATE '2018-02-01'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), debet_amount
      FROM ft_posting_f WHERE oper_date = DATE '2018-02-01'
),
totals AS (
    SELECT on_date, account_rk,
           CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
           CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount
      FROM legs GROUP BY on_date, account_rk
),
ccy AS (
    SELECT t.on_date, t.account_rk, arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk
      FROM totals t JOIN md_account_d a
        ON a.account_rk = t.account_rk
       AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY t.on_date, t.account_rk
),
rate AS (
    SELECT c.on_date, c.account_rk, arg_max_null(r.reduced_cource, r.data_actual_date) AS rate
      FROM ccy c JOIN md_exchange_rate_d r
        ON r.currency_rk = c.currency_rk
       AND c.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY c.on_date, c.account_rk
)
SELECT t.on_date, CAST(t.account_rk AS BIGINT) AS account_rk,
       t.credit_amount,
       CAST(t.credit_amount * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
       t.debet_amount,
       CAST(t.debet_amount * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM totals t LEFT JOIN rate r USING (on_date, account_rk)
