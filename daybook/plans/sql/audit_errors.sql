-- Failed runs per process and first line of the error message.
WITH e AS (
    SELECT process, finished_at,
           CASE WHEN regexp_matches(extra, '(^|; )sqlerrm=')
                THEN split_part(substr(extra, strpos(extra, 'sqlerrm=') + 8), chr(10), 1) END AS message
      FROM etl_log WHERE event = 'ERROR'
)
SELECT process, message, CAST(count(*) AS BIGINT) AS errors, max(finished_at) AS last_at
  FROM e GROUP BY process, message
