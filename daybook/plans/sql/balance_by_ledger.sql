-- Month-end rouble balances per ledger account and type.
SELECT on_date, substr(account_number, 1, 5) AS ledger_account, char_type,
       CAST(sum(balance_out_rub) AS DECIMAL(38,8)) AS balance_out_rub,
       CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE balance_out_rub IS NULL) AS BIGINT) AS null_balances
  FROM {{_balance_chains}}
 WHERE on_date = last_day(on_date)
 GROUP BY 1, 2, 3
