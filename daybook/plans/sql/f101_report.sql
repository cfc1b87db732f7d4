-- Period report by ledger account for January 2018.
WITH periods AS (
    SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, DATE '2017-12-31' AS before
),
{{raw:_f101_body}}
