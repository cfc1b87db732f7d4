-- The hundred most frequent debit-credit account pairs of 2018.
WITH p AS (
    SELECT debet_account_rk, credit_account_rk, count(*) AS postings,
           CAST(sum(debet_amount) AS DECIMAL(38,8)) AS debet_amount_sum
      FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
     GROUP BY 1, 2
)
SELECT CAST(rank AS INTEGER) AS rank, debet_account_rk, credit_account_rk, CAST(postings AS BIGINT) AS postings, debet_amount_sum
  FROM (SELECT *, row_number() OVER (ORDER BY postings DESC, debet_account_rk, credit_account_rk) AS rank FROM p)
 WHERE rank <= 100
