-- Account versions in force on 2018-06-29.
SELECT * FROM md_account_d
 WHERE data_actual_date <= DATE '2018-06-29' AND DATE '2018-06-29' <= data_actual_end_date
