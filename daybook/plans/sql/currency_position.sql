-- Daily balances per currency and account type.
SELECT on_date, currency_rk, char_type,
       CAST(sum(balance_out) AS DECIMAL(38,8)) AS balance_out,
       CAST(sum(balance_out_rub) AS DECIMAL(38,8)) AS balance_out_rub,
       CAST(count(*) AS BIGINT) AS accounts
  FROM {{_balance_chains}}
 GROUP BY on_date, currency_rk, char_type
