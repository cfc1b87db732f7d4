-- Run-time statistics per process from END rows.
WITH d AS (
    SELECT process, CAST(datediff('microsecond', started_at, finished_at) AS DOUBLE) / 1000000 AS sec
      FROM etl_log WHERE event = 'END' AND started_at IS NOT NULL AND finished_at IS NOT NULL
)
SELECT process, CAST(count(*) AS BIGINT) AS runs, sum(sec) AS total_sec, avg(sec) AS mean_sec, max(sec) AS max_sec
  FROM d GROUP BY process
