-- Computed month-end balances against the source snapshots.
WITH c AS (
    SELECT on_date, account_rk, count(*) AS n, CASE WHEN count(*) = 1 THEN any_value(balance_out) END AS bal
      FROM {{balance_range}} WHERE on_date = last_day(on_date) GROUP BY 1, 2
),
s AS (
    SELECT on_date, account_rk, count(*) AS n, CASE WHEN count(*) = 1 THEN any_value(balance_out) END AS bal
      FROM ft_balance_f
     WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' AND on_date = last_day(on_date)
     GROUP BY 1, 2
)
SELECT COALESCE(c.on_date, s.on_date) AS on_date, COALESCE(c.account_rk, s.account_rk) AS account_rk,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n_computed, CAST(COALESCE(s.n, 0) AS BIGINT) AS n_snapshot,
       c.bal AS computed_balance, s.bal AS snapshot_balance,
       CAST(c.bal - s.bal AS DECIMAL(24,8)) AS difference,
       CASE WHEN COALESCE(c.n, 0) > 1 OR COALESCE(s.n, 0) > 1 THEN 'ambiguous'
            WHEN s.n IS NULL THEN 'missing_snapshot'
            WHEN c.n IS NULL THEN 'missing_computed'
            WHEN c.bal IS NOT DISTINCT FROM s.bal THEN 'match'
            ELSE 'differs' END AS status
  FROM c FULL JOIN s ON c.on_date = s.on_date AND c.account_rk = s.account_rk
