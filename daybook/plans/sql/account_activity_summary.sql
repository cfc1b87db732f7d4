-- Legs, active days, first and last leg date of 2018 and version count per account.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk FROM ft_posting_f
     WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
    UNION ALL
    SELECT oper_date, debet_account_rk FROM ft_posting_f
     WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
),
v AS (SELECT account_rk, count(*) AS versions FROM md_account_d GROUP BY 1)
SELECT l.account_rk, CAST(count(*) AS BIGINT) AS legs, CAST(count(DISTINCT l.on_date) AS BIGINT) AS active_days,
       min(l.on_date) AS first_date, max(l.on_date) AS last_date,
       CAST(COALESCE(any_value(v.versions), 0) AS BIGINT) AS versions
  FROM legs l LEFT JOIN v USING (account_rk)
 GROUP BY l.account_rk
