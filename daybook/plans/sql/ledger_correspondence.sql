-- Postings of 2018 per month, debited ledger and credited ledger, with exact rouble sums.
WITH p AS (
    SELECT row_number() OVER () AS id, * FROM ft_posting_f
     WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
),
sides AS (
    SELECT id, oper_date, 'D' AS side, debet_account_rk AS account_rk, debet_amount AS amount FROM p
    UNION ALL
    SELECT id, oper_date, 'C', credit_account_rk, credit_amount FROM p
),
versioned AS (
    SELECT s.*, a.account_number, a.currency_rk
      FROM sides s LEFT JOIN md_account_d a
        ON a.account_rk = s.account_rk AND s.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
   QUALIFY row_number() OVER (PARTITION BY s.id, s.side ORDER BY a.data_actual_date DESC) = 1
),
rated AS (
    SELECT v.*, r.reduced_cource
      FROM versioned v LEFT JOIN md_exchange_rate_d r
        ON r.currency_rk = v.currency_rk
       AND v.oper_date BETWEEN r.data_actual_date AND COALESCE(r.data_actual_end_date, DATE '9999-12-31')
   QUALIFY row_number() OVER (PARTITION BY v.id, v.side ORDER BY r.data_actual_date DESC) = 1
),
roubles AS (
    SELECT id, oper_date, side, substr(account_number, 1, 5) AS ledger,
           CAST(amount AS DECIMAL(23,8)) * COALESCE(reduced_cource, CAST(1 AS DECIMAL(14,8))) AS amount_rub
      FROM rated
)
SELECT CAST(date_trunc('month', d.oper_date) AS DATE) AS month_start,
       d.ledger AS debet_ledger, c.ledger AS credit_ledger, COUNT(*) AS postings,
       CAST(SUM(d.amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub,
       CAST(SUM(c.amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub
  FROM roubles d JOIN roubles c ON c.id = d.id AND d.side = 'D' AND c.side = 'C'
 GROUP BY ALL
