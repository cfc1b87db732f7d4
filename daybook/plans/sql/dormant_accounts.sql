-- Accounts open on 2018-12-31 without a leg from 2018-10-03.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk FROM ft_posting_f WHERE oper_date <= DATE '2018-12-31'
    UNION ALL
    SELECT oper_date, debet_account_rk FROM ft_posting_f WHERE oper_date <= DATE '2018-12-31'
),
last AS (SELECT account_rk, max(on_date) AS last_leg_date FROM legs GROUP BY 1),
open AS (
    SELECT DISTINCT account_rk FROM md_account_d
     WHERE DATE '2018-12-31' BETWEEN data_actual_date AND data_actual_end_date
)
SELECT o.account_rk, l.last_leg_date
  FROM open o LEFT JOIN last l USING (account_rk)
 WHERE l.last_leg_date IS NULL OR l.last_leg_date < DATE '2018-10-03'
