-- Repeated declared keys in the source tables and the run log.
SELECT 'ft_balance_f' AS table_name, on_date AS key_date, account_rk AS key_id, CAST(count(*) AS BIGINT) AS n
  FROM ft_balance_f GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'md_account_d', data_actual_date, account_rk, count(*) FROM md_account_d GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'md_currency_d', data_actual_date, currency_rk, count(*) FROM md_currency_d GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'md_exchange_rate_d', data_actual_date, currency_rk, count(*) FROM md_exchange_rate_d GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'md_ledger_account_s', start_date, CAST(ledger_account AS BIGINT), count(*) FROM md_ledger_account_s GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'etl_log', CAST(NULL AS DATE), log_id, count(*) FROM etl_log GROUP BY 2, 3 HAVING count(*) > 1
