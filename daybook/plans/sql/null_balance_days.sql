-- Accounts with NULL daily balances.
SELECT account_rk, CAST(count(DISTINCT on_date) AS BIGINT) AS null_days,
       min(on_date) AS first_date, max(on_date) AS last_date
  FROM {{balance_range}}
 WHERE balance_out IS NULL
 GROUP BY account_rk
