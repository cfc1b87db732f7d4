-- Postings that debit and credit the same account.
SELECT * FROM ft_posting_f WHERE credit_account_rk = debet_account_rk
