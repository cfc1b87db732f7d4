-- Account versions of 2018 whose type differs from an overlapping ledger version's.
SELECT a.account_rk, a.data_actual_date, l.ledger_account, l.start_date, a.char_type, l.characteristic
  FROM md_account_d a JOIN md_ledger_account_s l
    ON regexp_full_match(substr(a.account_number, 1, 5), '[0-9]{5}')
   AND l.ledger_account = CAST(substr(a.account_number, 1, 5) AS INTEGER)
   AND l.start_date <= a.data_actual_end_date
   AND a.data_actual_date <= COALESCE(l.end_date, DATE '9999-12-31')
 WHERE a.data_actual_date <= a.data_actual_end_date
   AND a.data_actual_date <= DATE '2018-12-31' AND DATE '2018-01-01' <= a.data_actual_end_date
   AND a.char_type IS DISTINCT FROM l.characteristic
