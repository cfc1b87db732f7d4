-- Daily rouble debit and credit totals across accounts.
SELECT on_date,
       CAST(COALESCE(sum(debet_amount_rub), 0) AS DECIMAL(38,8)) AS debit_rub,
       CAST(COALESCE(sum(credit_amount_rub), 0) AS DECIMAL(38,8)) AS credit_rub,
       CAST(COALESCE(sum(debet_amount_rub), 0) - COALESCE(sum(credit_amount_rub), 0) AS DECIMAL(38,8)) AS difference
  FROM {{turnover_range}}
 GROUP BY on_date
