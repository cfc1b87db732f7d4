-- Daily closing balances of 2018, from the balance chains.
SELECT on_date, account_rk, balance_out, balance_out_rub FROM {{_balance_chains}}
