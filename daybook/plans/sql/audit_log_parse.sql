-- Typed fields of the extra column: items before sqlerrm, then the message.
WITH h AS (
    SELECT *, CASE WHEN extra IS NULL THEN NULL
                   WHEN regexp_matches(extra, '(^|; )sqlerrm=') THEN substr(extra, 1, strpos(extra, 'sqlerrm=') - 1)
                   ELSE extra END AS head
      FROM etl_log
)
SELECT log_id, process, event,
       TRY_CAST(NULLIF(regexp_extract(head, '(?:^|; )on_date=([^;]*)', 1), '') AS DATE) AS on_date,
       TRY_CAST(NULLIF(regexp_extract(head, '(?:^|; )parent_log_id=([^;]*)', 1), '') AS BIGINT) AS parent_log_id,
       TRY_CAST(NULLIF(regexp_extract(head, '(?:^|; )duration_sec=([^;]*)', 1), '') AS DECIMAL(18,3)) AS duration_sec,
       CASE WHEN regexp_matches(extra, '(^|; )sqlerrm=') THEN substr(extra, strpos(extra, 'sqlerrm=') + 8) END AS sqlerrm
  FROM h
