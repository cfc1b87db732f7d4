-- Posting sums against turnover sums per day of 2018 with postings.
WITH p AS (
    SELECT oper_date AS on_date,
           CAST(COALESCE(sum(credit_amount), 0) AS DECIMAL(38,8)) AS posting_credit,
           CAST(COALESCE(sum(debet_amount), 0) AS DECIMAL(38,8)) AS posting_debit
      FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
     GROUP BY oper_date
),
t AS (
    SELECT on_date,
           CAST(COALESCE(sum(credit_amount), 0) AS DECIMAL(38,8)) AS turnover_credit,
           CAST(COALESCE(sum(debet_amount), 0) AS DECIMAL(38,8)) AS turnover_debit
      FROM {{turnover_range}} GROUP BY on_date
)
SELECT p.on_date, p.posting_credit, COALESCE(t.turnover_credit, 0) AS turnover_credit,
       p.posting_debit, COALESCE(t.turnover_debit, 0) AS turnover_debit,
       p.posting_credit = COALESCE(t.turnover_credit, 0) AND p.posting_debit = COALESCE(t.turnover_debit, 0) AS matches
  FROM p LEFT JOIN t USING (on_date)
