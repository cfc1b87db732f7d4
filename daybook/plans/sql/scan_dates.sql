-- Debit side of the March 2018 postings.
SELECT oper_date, debet_account_rk, debet_amount
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31'
