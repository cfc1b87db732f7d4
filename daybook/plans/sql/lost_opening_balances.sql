-- Opening rows of 2017-12-31 whose account is not active on 2018-01-01.
SELECT s.on_date, s.account_rk, s.balance_out, s.balance_out_rub,
       CASE WHEN s.account_rk IN (SELECT account_rk FROM md_account_d) THEN 'not_active' ELSE 'unknown_account' END AS reason
  FROM {{seed_balances}} s
 WHERE s.account_rk NOT IN (
       SELECT account_rk FROM md_account_d
        WHERE DATE '2018-01-01' BETWEEN data_actual_date AND data_actual_end_date)
