-- Credit and debit totals per account and day over all dated postings.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(0 AS DECIMAL(23,8)) AS debet_amount
      FROM ft_posting_f WHERE oper_date IS NOT NULL
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), debet_amount
      FROM ft_posting_f WHERE oper_date IS NOT NULL
)
SELECT on_date, account_rk,
       CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount
  FROM legs GROUP BY on_date, account_rk
