-- Same-currency postings of 2018 whose two amounts differ.
WITH p AS (
    SELECT row_number() OVER () AS rid, * FROM ft_posting_f
     WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
       AND credit_amount IS NOT NULL AND debet_amount IS NOT NULL AND credit_amount <> debet_amount
),
c AS (
    SELECT p.rid, arg_max_null(a.currency_rk, a.data_actual_date) AS ccy
      FROM p JOIN md_account_d a ON a.account_rk = p.credit_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY p.rid
),
d AS (
    SELECT p.rid, arg_max_null(a.currency_rk, a.data_actual_date) AS ccy
      FROM p JOIN md_account_d a ON a.account_rk = p.debet_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
     GROUP BY p.rid
)
SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, p.credit_amount, p.debet_amount,
       c.ccy AS currency_rk, CAST(p.debet_amount - p.credit_amount AS DECIMAL(24,8)) AS difference
  FROM p JOIN c USING (rid) JOIN d USING (rid)
 WHERE c.ccy = d.ccy
