-- Each posting as a credit leg and a debit leg.
SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'C' AS side,
       credit_amount, CAST(0 AS DECIMAL(23,8)) AS debet_amount
  FROM ft_posting_f
UNION ALL
SELECT oper_date, debet_account_rk, 'D', CAST(0 AS DECIMAL(23,8)), debet_amount
  FROM ft_posting_f
