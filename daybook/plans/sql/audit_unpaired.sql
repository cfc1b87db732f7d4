-- START rows of runs that logged neither END nor ERROR.
SELECT s.log_id, s.process, s.started_at,
       TRY_CAST(NULLIF(regexp_extract(s.extra, '(?:^|; )on_date=([^;]*)', 1), '') AS DATE) AS on_date
  FROM etl_log s
 WHERE s.event = 'START'
   AND NOT EXISTS (
       SELECT 1 FROM etl_log e
        WHERE e.event IN ('END', 'ERROR') AND e.process = s.process AND e.started_at = s.started_at)
