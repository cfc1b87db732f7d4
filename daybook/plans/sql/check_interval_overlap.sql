-- Versions overlapping an earlier-starting version of the same key, or sharing its start.
WITH v AS (
    SELECT 'md_account_d' AS table_name, account_rk AS key_id, data_actual_date AS s, data_actual_end_date AS e FROM md_account_d
    UNION ALL
    SELECT 'md_currency_d', currency_rk, data_actual_date, COALESCE(data_actual_end_date, DATE '9999-12-31') FROM md_currency_d
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, COALESCE(data_actual_end_date, DATE '9999-12-31') FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', ledger_account, start_date, COALESCE(end_date, DATE '9999-12-31') FROM md_ledger_account_s
),
u AS (SELECT row_number() OVER () AS rid, * FROM v WHERE s <= e)
SELECT DISTINCT a.table_name, CAST(a.key_id AS BIGINT) AS key_id, a.s AS start_date
  FROM u a JOIN u b
    ON a.table_name = b.table_name AND a.key_id = b.key_id AND a.rid <> b.rid
   AND (b.s < a.s AND a.s <= b.e OR b.s = a.s)
