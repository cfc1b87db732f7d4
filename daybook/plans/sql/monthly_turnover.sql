-- Monthly turnover per account.
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, account_rk,
       CAST(sum(credit_amount) AS DECIMAL(33,8)) AS credit_amount,
       CAST(sum(credit_amount_rub) AS DECIMAL(33,8)) AS credit_amount_rub,
       CAST(sum(debet_amount) AS DECIMAL(33,8)) AS debet_amount,
       CAST(sum(debet_amount_rub) AS DECIMAL(33,8)) AS debet_amount_rub,
       CAST(count(*) AS BIGINT) AS active_days
  FROM {{turnover_range}}
 GROUP BY 1, 2
