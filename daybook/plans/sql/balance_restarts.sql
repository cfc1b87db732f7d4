-- Account-days whose balance restarts from zero.
SELECT on_date, account_rk,
       CASE WHEN bool_or(from_marker) THEN 'no_prior_row' ELSE 'null_prior' END AS reason
  FROM {{_balance_chains}}
 GROUP BY on_date, account_rk
HAVING bool_or(from_marker) OR count(balance_in) = 0
