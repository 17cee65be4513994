-- Error lines of their own stage per stage and 60-second period aligned to 1970-01-01 00:00:00.
SELECT stage, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000 + 60000000) AS window_end,
       CAST(count(*) AS BIGINT) AS error_count
FROM run_log
WHERE (stage = 'ingest' AND contains(message, 'IngestionError'))
   OR (stage = 'transform' AND contains(message, 'TransformationError'))
   OR (stage = 'load' AND contains(message, 'LoadError'))
GROUP BY ALL
