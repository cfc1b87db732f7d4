-- Balance chains of 2018: the one-day step applied day after day from the
-- seed of 2017-12-31 by a recursive CTE. Each day carries a marker row
-- (account_rk NULL, key -1) so that accounts without a previous row
-- (prev_key -1) start from it. balance_in is the previous balance of the
-- chain (NULL when it came from the marker); the day's type, currency,
-- account number and turnover are joined back after the walk.
WITH RECURSIVE
days AS (
    SELECT CAST(d AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) g(d)
),
acc AS MATERIALIZED (
    SELECT d.on_date, a.account_rk, arg_max_null(a.char_type, a.data_actual_date) AS char_type,
           arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk,
           arg_max_null(a.account_number, a.data_actual_date) AS account_number
      FROM days d JOIN md_account_d a
        ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY d.on_date, a.account_rk
),
legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(0 AS DECIMAL(23,8)) AS debet_amount
      FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), debet_amount
      FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
),
totals AS (
    SELECT on_date, account_rk,
           CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
           CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount
      FROM legs GROUP BY on_date, account_rk
),
ccy AS (
    SELECT t.on_date, t.account_rk, arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk
      FROM totals t JOIN md_account_d a
        ON a.account_rk = t.account_rk
       AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY t.on_date, t.account_rk
),
rate AS (
    SELECT c.on_date, c.account_rk, arg_max_null(r.reduced_cource, r.data_actual_date) AS rate
      FROM ccy c JOIN md_exchange_rate_d r
        ON r.currency_rk = c.currency_rk
       AND c.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY c.on_date, c.account_rk
),
turn AS (
    SELECT t.on_date, t.account_rk, t.credit_amount, t.debet_amount,
           CAST(t.credit_amount * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
           CAST(t.debet_amount * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
      FROM totals t LEFT JOIN rate r USING (on_date, account_rk)
),
snap AS (
    SELECT row_number() OVER () AS rid, * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
),
snap_rate AS (
    SELECT s.rid, arg_max_null(r.reduced_cource, r.data_actual_date) AS rate
      FROM snap s JOIN md_exchange_rate_d r
        ON r.currency_rk = s.currency_rk
       AND s.on_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
     GROUP BY s.rid
),
seed AS MATERIALIZED (
    SELECT s.on_date, s.account_rk, s.balance_out,
           CAST(s.balance_out * COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
      FROM snap s LEFT JOIN snap_rate r USING (rid)
),
step AS MATERIALIZED (
    SELECT a.on_date, a.account_rk, a.char_type,
           t.credit_amount, t.debet_amount, t.credit_amount_rub, t.debet_amount_rub,
           CASE WHEN (a.on_date = DATE '2018-01-01' AND a.account_rk IN (SELECT account_rk FROM seed))
                  OR b.account_rk IS NOT NULL
                THEN a.account_rk ELSE -1 END AS prev_key
      FROM acc a
      LEFT JOIN turn t USING (on_date, account_rk)
      LEFT JOIN acc b ON b.account_rk = a.account_rk AND b.on_date = a.on_date - 1
    UNION ALL
    SELECT on_date, NULL, NULL, NULL, NULL, NULL, NULL, -1 FROM days
),
bal(on_date, account_rk, balance_out, balance_out_rub, balance_in, balance_in_rub, from_marker) AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub,
           CAST(NULL AS DECIMAL(23,8)), CAST(NULL AS DECIMAL(23,8)), FALSE FROM seed
    UNION ALL
    SELECT DATE '2017-12-31', NULL, NULL, NULL, NULL, NULL, FALSE
    UNION ALL
    SELECT s.on_date, s.account_rk,
           -- Debits raise an asset and lower a liability; other types have no balance.
           CAST(COALESCE(p.balance_out, 0)
                + (COALESCE(s.debet_amount, 0) - COALESCE(s.credit_amount, 0))
                * CASE WHEN s.account_rk IS NOT NULL THEN CASE s.char_type WHEN chr(1040) THEN 1 WHEN chr(1055) THEN -1 END END
                AS DECIMAL(23,8)),
           -- Debits raise an asset and lower a liability; other types have no balance.
           CAST(COALESCE(p.balance_out_rub, 0)
                + (COALESCE(s.debet_amount_rub, 0) - COALESCE(s.credit_amount_rub, 0))
                * CASE WHEN s.account_rk IS NOT NULL THEN CASE s.char_type WHEN chr(1040) THEN 1 WHEN chr(1055) THEN -1 END END
                AS DECIMAL(23,8)),
           p.balance_out, p.balance_out_rub, p.account_rk IS NULL
      FROM bal p JOIN step s
        ON s.on_date = p.on_date + 1 AND s.prev_key = COALESCE(p.account_rk, -1)
)
SELECT b.on_date, CAST(b.account_rk AS BIGINT) AS account_rk, a.char_type, a.currency_rk, a.account_number,
       b.balance_in, b.balance_in_rub, b.from_marker,
       t.debet_amount, t.debet_amount_rub, t.credit_amount, t.credit_amount_rub,
       b.balance_out, b.balance_out_rub
  FROM bal b
  JOIN acc a ON a.on_date = b.on_date AND a.account_rk = b.account_rk
  LEFT JOIN turn t ON t.on_date = b.on_date AND t.account_rk = b.account_rk
 WHERE b.account_rk IS NOT NULL AND b.on_date >= DATE '2018-01-01'
