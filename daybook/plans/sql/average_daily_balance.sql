-- Average daily balance per account and month, rounded once half away from
-- zero: sums and the rounding run on integer hundred-millionths.
WITH b AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, account_rk,
           CAST(balance_out * 100000000 AS HUGEINT) AS v, CAST(balance_out_rub * 100000000 AS HUGEINT) AS v_rub
      FROM {{balance_range}}
),
s AS (
    SELECT month_start, account_rk, sum(v) AS sv, count(v) AS nv, sum(v_rub) AS sr, count(v_rub) AS nr
      FROM b GROUP BY 1, 2
)
SELECT month_start, account_rk, CAST(nv AS BIGINT) AS days,
       CASE WHEN nv > 0 THEN CAST(
           (CASE WHEN sv >= 0 THEN (2 * sv + nv) // (2 * nv) ELSE -((2 * (-sv) + nv) // (2 * nv)) END)
           * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(23,8)) END AS avg_balance,
       CASE WHEN nr > 0 THEN CAST(
           (CASE WHEN sr >= 0 THEN (2 * sr + nr) // (2 * nr) ELSE -((2 * (-sr) + nr) // (2 * nr)) END)
           * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(23,8)) END AS avg_balance_rub
  FROM s
