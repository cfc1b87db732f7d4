-- Postings loaded more than once.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CAST(count(*) AS BIGINT) AS copies
  FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
