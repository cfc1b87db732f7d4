bal AS (
    SELECT on_date, account_rk, balance_out_rub FROM {{seed_balances}}
    UNION ALL
    SELECT on_date, account_rk, balance_out_rub FROM {{balance_range}}
),
measures AS (
    SELECT p.from_date, p.to_date, b.account_rk, b.balance_out_rub AS bin, NULL AS deb, NULL AS cre, NULL AS bout
      FROM periods p JOIN bal b ON b.on_date = p.before
    UNION ALL
    SELECT p.from_date, p.to_date, b.account_rk, NULL, NULL, NULL, b.balance_out_rub
      FROM periods p JOIN bal b ON b.on_date = p.to_date
    UNION ALL
    SELECT p.from_date, p.to_date, t.account_rk, NULL, t.debet_amount_rub, t.credit_amount_rub, NULL
      FROM periods p JOIN {{turnover_range}} t ON t.on_date BETWEEN p.from_date AND p.to_date
),
per_account AS (
    SELECT from_date, to_date, account_rk, sum(bin) AS bin, sum(deb) AS deb, sum(cre) AS cre, sum(bout) AS bout
      FROM measures GROUP BY 1, 2, 3
),
cls AS (
    SELECT p.from_date, p.to_date, a.account_rk,
           substr(arg_max_null(a.account_number, a.data_actual_date), 1, 5) AS ledger_account,
           arg_max_null(a.char_type, a.data_actual_date) AS characteristic,
           COALESCE(arg_max_null(a.currency_code, a.data_actual_date) IN ('643', '810'), FALSE) AS home
      FROM periods p JOIN md_account_d a
        ON a.data_actual_date <= a.data_actual_end_date
       AND a.data_actual_date <= p.to_date AND p.from_date <= a.data_actual_end_date
     GROUP BY 1, 2, 3
),
chap AS (
    SELECT c.from_date, c.account_rk, arg_max_null(l.chapter, l.start_date) AS chapter
      FROM cls c JOIN md_ledger_account_s l
        ON regexp_full_match(c.ledger_account, '[0-9]{5}') AND l.ledger_account = CAST(c.ledger_account AS INTEGER)
       AND c.to_date BETWEEN l.start_date AND COALESCE(l.end_date, DATE '9999-12-31')
     GROUP BY 1, 2
),
rows AS (
    SELECT c.from_date, c.to_date, h.chapter, c.ledger_account, c.characteristic, c.home,
           m.bin, m.deb, m.cre, m.bout
      FROM cls c
      LEFT JOIN chap h ON h.from_date = c.from_date AND h.account_rk = c.account_rk
      LEFT JOIN per_account m ON m.from_date = c.from_date AND m.account_rk = c.account_rk
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       CAST(COALESCE(sum(bin) FILTER (WHERE home), 0) AS DECIMAL(23,8)) AS balance_in_rub,
       CAST(COALESCE(sum(bin) FILTER (WHERE NOT home), 0) AS DECIMAL(23,8)) AS balance_in_val,
       CAST(COALESCE(sum(bin), 0) AS DECIMAL(23,8)) AS balance_in_total,
       CAST(COALESCE(sum(deb) FILTER (WHERE home), 0) AS DECIMAL(23,8)) AS turn_deb_rub,
       CAST(COALESCE(sum(deb) FILTER (WHERE NOT home), 0) AS DECIMAL(23,8)) AS turn_deb_val,
       CAST(COALESCE(sum(deb), 0) AS DECIMAL(23,8)) AS turn_deb_total,
       CAST(COALESCE(sum(cre) FILTER (WHERE home), 0) AS DECIMAL(23,8)) AS turn_cre_rub,
       CAST(COALESCE(sum(cre) FILTER (WHERE NOT home), 0) AS DECIMAL(23,8)) AS turn_cre_val,
       CAST(COALESCE(sum(cre), 0) AS DECIMAL(23,8)) AS turn_cre_total,
       CAST(COALESCE(sum(bout) FILTER (WHERE home), 0) AS DECIMAL(23,8)) AS balance_out_rub,
       CAST(COALESCE(sum(bout) FILTER (WHERE NOT home), 0) AS DECIMAL(23,8)) AS balance_out_val,
       CAST(COALESCE(sum(bout), 0) AS DECIMAL(23,8)) AS balance_out_total
  FROM rows
 GROUP BY from_date, to_date, chapter, ledger_account, characteristic
