-- Month-end balances below zero.
SELECT on_date, account_rk, char_type, balance_out, balance_out_rub
  FROM {{_balance_chains}}
 WHERE on_date = last_day(on_date) AND balance_out < 0
