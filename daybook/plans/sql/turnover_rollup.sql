-- Monthly rouble turnover by chapter and ledger account with subtotals.
WITH v AS (
    SELECT t.on_date, t.account_rk, arg_max_null(a.account_number, a.data_actual_date) AS account_number
      FROM {{turnover_range}} t JOIN md_account_d a
        ON a.account_rk = t.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY 1, 2
),
r AS (
    SELECT t.on_date, t.account_rk, t.debet_amount_rub, t.credit_amount_rub,
           substr(v.account_number, 1, 5) AS ledger_account
      FROM {{turnover_range}} t LEFT JOIN v USING (on_date, account_rk)
),
c AS (
    SELECT r.on_date, r.account_rk, arg_max_null(l.chapter, l.start_date) AS chapter
      FROM r JOIN md_ledger_account_s l
        ON regexp_full_match(r.ledger_account, '[0-9]{5}') AND l.ledger_account = CAST(r.ledger_account AS INTEGER)
       AND r.on_date BETWEEN l.start_date AND COALESCE(l.end_date, DATE '9999-12-31')
     GROUP BY 1, 2
),
rows AS (
    SELECT CAST(date_trunc('month', r.on_date) AS DATE) AS month_start, c.chapter, r.ledger_account,
           r.debet_amount_rub, r.credit_amount_rub
      FROM r LEFT JOIN c USING (on_date, account_rk)
)
SELECT CAST(CASE grouping(month_start, chapter, ledger_account) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       month_start, chapter, ledger_account,
       CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub,
       CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub
  FROM rows
 GROUP BY ROLLUP (month_start, chapter, ledger_account)
