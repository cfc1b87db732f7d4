-- Runs of at least five calendar days of 2018 on which an account is below zero.
WITH below AS (
    SELECT account_rk, on_date, min(balance_out) AS lowest FROM {{balance_range}} WHERE balance_out < 0 GROUP BY 1, 2
),
runs AS (
    SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INTEGER) AS run FROM below
)
SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day, min(lowest) AS lowest_balance
  FROM runs GROUP BY account_rk, run HAVING count(*) >= 5
