-- Ten accounts with the largest gross rouble turnover per month.
WITH g AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, account_rk,
           CAST(sum(COALESCE(debet_amount_rub, 0) + COALESCE(credit_amount_rub, 0)) AS DECIMAL(38,8)) AS gross_rub
      FROM {{turnover_range}} GROUP BY 1, 2
)
SELECT month_start, CAST(rank AS INTEGER) AS rank, account_rk, gross_rub FROM (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY gross_rub DESC, account_rk) AS rank FROM g
) WHERE rank <= 10
