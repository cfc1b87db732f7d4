-- Account versions whose currency code disagrees with the currency dimension.
WITH e AS (
    SELECT a.account_rk, a.data_actual_date, any_value(a.currency_rk) AS currency_rk, any_value(a.currency_code) AS currency_code,
           arg_max_null(c.currency_code, c.data_actual_date) AS expected_code
      FROM md_account_d a LEFT JOIN md_currency_d c
        ON c.currency_rk = a.currency_rk
       AND a.data_actual_date BETWEEN c.data_actual_date AND COALESCE(c.data_actual_end_date, DATE '9999-12-31')
     GROUP BY a.account_rk, a.data_actual_date
)
SELECT * FROM e
 WHERE expected_code IS NULL
    OR NOT (currency_code IS NOT DISTINCT FROM expected_code OR (expected_code = '643' AND currency_code = '810'))
