-- The 2018 turnover mart after replacing March with the rows of 1 to 15 March.
SELECT * FROM {{turnover_range}} WHERE on_date NOT BETWEEN DATE '2018-03-16' AND DATE '2018-03-31'
