-- Active account-days of 2018; overlapping versions give the day once with
-- the fields of the latest-starting version.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) g(d)
)
SELECT d.on_date, a.account_rk,
       arg_max_null(a.char_type, a.data_actual_date) AS char_type,
       arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk
  FROM days d JOIN md_account_d a
    ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
 GROUP BY d.on_date, a.account_rk
