-- Opening balance, turnover and closing balance per balance chain row.
SELECT on_date, account_rk, balance_in, debet_amount, credit_amount, balance_out FROM {{_balance_chains}}
