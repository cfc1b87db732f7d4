-- Rows each mart holds per process and date after building 2018 from the seed.
WITH c AS (SELECT * FROM {{mart_row_counts}})
SELECT 'fill_account_turnover_f' AS process, on_date, turnover_rows AS rows_affected FROM c WHERE on_date >= DATE '2018-01-01'
UNION ALL
SELECT 'fill_account_balance_f', on_date, balance_rows FROM c WHERE on_date >= DATE '2018-01-01'
UNION ALL
SELECT 'seed_balance_2017_12_31', on_date, balance_rows FROM c WHERE on_date = DATE '2017-12-31'
