-- Accounts in postings without any account dimension row.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'C' AS side, credit_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, debet_account_rk, 'D', debet_amount FROM ft_posting_f
)
SELECT account_rk, CAST(count(*) AS BIGINT) AS legs, min(on_date) AS first_date, max(on_date) AS last_date,
       CAST(sum(amount) FILTER (WHERE side = 'D') AS DECIMAL(38,8)) AS debet_total,
       CAST(sum(amount) FILTER (WHERE side = 'C') AS DECIMAL(38,8)) AS credit_total
  FROM legs
 WHERE account_rk NOT IN (SELECT account_rk FROM md_account_d)
 GROUP BY account_rk
