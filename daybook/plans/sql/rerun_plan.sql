-- Dates each mart procedure of 2018 has no END row for, with its last event.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) g(d)
),
cal AS (
    SELECT p.process, d.on_date
      FROM days d, (VALUES ('fill_account_turnover_f'), ('fill_account_balance_f')) p(process)
),
named AS (
    SELECT process, event, created_at, log_id,
           TRY_CAST(NULLIF(regexp_extract(
               CASE WHEN regexp_matches(extra, '(^|; )sqlerrm=') THEN substr(extra, 1, strpos(extra, 'sqlerrm=') - 1) ELSE extra END,
               '(?:^|; )on_date=([^;]*)', 1), '') AS DATE) AS on_date
      FROM etl_log
),
s AS (
    SELECT process, on_date, bool_or(event = 'END') AS done,
           arg_max_null(event, (created_at, log_id)) AS last_event
      FROM named WHERE on_date IS NOT NULL GROUP BY 1, 2
)
SELECT c.process, c.on_date, s.last_event
  FROM cal c LEFT JOIN s USING (process, on_date)
 WHERE NOT COALESCE(s.done, FALSE)
