-- Postings with a NULL date or amount.
SELECT *, concat_ws(',',
           CASE WHEN oper_date IS NULL THEN 'oper_date' END,
           CASE WHEN credit_amount IS NULL THEN 'credit_amount' END,
           CASE WHEN debet_amount IS NULL THEN 'debet_amount' END) AS null_columns
  FROM ft_posting_f
 WHERE oper_date IS NULL OR credit_amount IS NULL OR debet_amount IS NULL
