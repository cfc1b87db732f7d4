-- Daily rouble turnover per ledger account of the version in force.
WITH v AS (
    SELECT t.on_date, t.account_rk, arg_max_null(a.account_number, a.data_actual_date) AS account_number
      FROM {{turnover_range}} t JOIN md_account_d a
        ON a.account_rk = t.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY 1, 2
)
SELECT t.on_date, substr(v.account_number, 1, 5) AS ledger_account,
       CAST(sum(t.debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub,
       CAST(sum(t.credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub,
       CAST(count(*) AS BIGINT) AS accounts
  FROM {{turnover_range}} t LEFT JOIN v USING (on_date, account_rk)
 GROUP BY 1, 2
