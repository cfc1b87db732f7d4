-- START, END and ERROR counts and rows written per process.
SELECT process,
       CAST(count(*) FILTER (WHERE event = 'START') AS BIGINT) AS start_count,
       CAST(count(*) FILTER (WHERE event = 'END') AS BIGINT) AS end_count,
       CAST(count(*) FILTER (WHERE event = 'ERROR') AS BIGINT) AS error_count,
       CAST(sum(rows_affected) FILTER (WHERE event = 'END') AS BIGINT) AS rows_affected_total,
       CAST(count(*) FILTER (WHERE event = 'START') - count(*) FILTER (WHERE event = 'END')
            - count(*) FILTER (WHERE event = 'ERROR') AS BIGINT) AS unpaired
  FROM etl_log GROUP BY process
