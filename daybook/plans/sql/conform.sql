-- Declared-schema violations of the six source tables.
WITH c AS (
    SELECT 'ft_posting_f' AS table_name, 'oper_date' AS column_name, 'null' AS kind, count(*) FILTER (WHERE oper_date IS NULL) AS violations FROM ft_posting_f
    UNION ALL SELECT 'ft_posting_f', 'credit_account_rk', 'null', count(*) FILTER (WHERE credit_account_rk IS NULL) FROM ft_posting_f
    UNION ALL SELECT 'ft_posting_f', 'debet_account_rk', 'null', count(*) FILTER (WHERE debet_account_rk IS NULL) FROM ft_posting_f
    UNION ALL SELECT 'ft_posting_f', 'credit_amount', 'out_of_range', count(*) FILTER (WHERE credit_amount IS NOT NULL AND TRY_CAST(credit_amount AS DECIMAL(23,8)) IS DISTINCT FROM credit_amount) FROM ft_posting_f
    UNION ALL SELECT 'ft_posting_f', 'debet_amount', 'out_of_range', count(*) FILTER (WHERE debet_amount IS NOT NULL AND TRY_CAST(debet_amount AS DECIMAL(23,8)) IS DISTINCT FROM debet_amount) FROM ft_posting_f
    UNION ALL SELECT 'ft_balance_f', 'on_date', 'null', count(*) FILTER (WHERE on_date IS NULL) FROM ft_balance_f
    UNION ALL SELECT 'ft_balance_f', 'account_rk', 'null', count(*) FILTER (WHERE account_rk IS NULL) FROM ft_balance_f
    UNION ALL SELECT 'ft_balance_f', 'balance_out', 'out_of_range', count(*) FILTER (WHERE balance_out IS NOT NULL AND TRY_CAST(balance_out AS DECIMAL(23,8)) IS DISTINCT FROM balance_out) FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', 'data_actual_date', 'null', count(*) FILTER (WHERE data_actual_date IS NULL) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'data_actual_end_date', 'null', count(*) FILTER (WHERE data_actual_end_date IS NULL) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'account_rk', 'null', count(*) FILTER (WHERE account_rk IS NULL) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'account_number', 'null', count(*) FILTER (WHERE account_number IS NULL) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'char_type', 'null', count(*) FILTER (WHERE char_type IS NULL) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'currency_code', 'null', count(*) FILTER (WHERE currency_code IS NULL) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'account_number', 'too_long', count(*) FILTER (WHERE length(account_number) > 20) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'char_type', 'too_long', count(*) FILTER (WHERE length(char_type) > 1) FROM md_account_d
    UNION ALL SELECT 'md_account_d', 'currency_code', 'too_long', count(*) FILTER (WHERE length(currency_code) > 3) FROM md_account_d
    UNION ALL SELECT 'md_currency_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_currency_d
    UNION ALL SELECT 'md_currency_d', 'data_actual_date', 'null', count(*) FILTER (WHERE data_actual_date IS NULL) FROM md_currency_d
    UNION ALL SELECT 'md_currency_d', 'currency_code', 'too_long', count(*) FILTER (WHERE length(currency_code) > 3) FROM md_currency_d
    UNION ALL SELECT 'md_currency_d', 'code_iso_char', 'too_long', count(*) FILTER (WHERE length(code_iso_char) > 3) FROM md_currency_d
    UNION ALL SELECT 'md_exchange_rate_d', 'data_actual_date', 'null', count(*) FILTER (WHERE data_actual_date IS NULL) FROM md_exchange_rate_d
    UNION ALL SELECT 'md_exchange_rate_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_exchange_rate_d
    UNION ALL SELECT 'md_exchange_rate_d', 'code_iso_num', 'too_long', count(*) FILTER (WHERE length(code_iso_num) > 3) FROM md_exchange_rate_d
    UNION ALL SELECT 'md_exchange_rate_d', 'reduced_cource', 'out_of_range', count(*) FILTER (WHERE reduced_cource IS NOT NULL AND TRY_CAST(reduced_cource AS DECIMAL(14,8)) IS DISTINCT FROM reduced_cource) FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', 'ledger_account', 'null', count(*) FILTER (WHERE ledger_account IS NULL) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'start_date', 'null', count(*) FILTER (WHERE start_date IS NULL) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'chapter', 'too_long', count(*) FILTER (WHERE length(chapter) > 1) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'chapter_name', 'too_long', count(*) FILTER (WHERE length(chapter_name) > 16) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'section_name', 'too_long', count(*) FILTER (WHERE length(section_name) > 22) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'subsection_name', 'too_long', count(*) FILTER (WHERE length(subsection_name) > 21) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'ledger1_account_name', 'too_long', count(*) FILTER (WHERE length(ledger1_account_name) > 47) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'ledger_account_name', 'too_long', count(*) FILTER (WHERE length(ledger_account_name) > 153) FROM md_ledger_account_s
    UNION ALL SELECT 'md_ledger_account_s', 'characteristic', 'too_long', count(*) FILTER (WHERE length(characteristic) > 1) FROM md_ledger_account_s
)
SELECT table_name, column_name, kind, CAST(violations AS BIGINT) AS violations FROM c WHERE violations > 0
