-- Legs of 2018 on known accounts with no version in force that day.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk FROM ft_posting_f
     WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
    UNION ALL
    SELECT oper_date, debet_account_rk FROM ft_posting_f
     WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
),
n AS (SELECT on_date, account_rk, count(*) AS legs FROM legs GROUP BY 1, 2),
s AS (
    SELECT n.on_date, n.account_rk, any_value(n.legs) AS legs,
           bool_or(a.data_actual_date <= a.data_actual_end_date
                   AND n.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS valid,
           count(*) FILTER (WHERE a.data_actual_date <= a.data_actual_end_date) AS usable,
           count(*) FILTER (WHERE a.data_actual_date <= a.data_actual_end_date AND a.data_actual_date > n.on_date) AS later,
           count(*) FILTER (WHERE a.data_actual_date <= a.data_actual_end_date AND a.data_actual_end_date < n.on_date) AS earlier
      FROM n JOIN md_account_d a USING (account_rk)
     GROUP BY 1, 2
)
SELECT on_date, account_rk, CAST(legs AS BIGINT) AS legs,
       CASE WHEN usable = 0 OR later = usable THEN 'not_yet_open'
            WHEN earlier = usable THEN 'closed' ELSE 'gap' END AS reason
  FROM s WHERE NOT valid
