-- One row per stage run from the distinct log lines.
WITH l AS (SELECT DISTINCT * FROM run_log),
r AS (
  SELECT stage, ts,
         CASE WHEN starts_with(message, 'START') OR starts_with(message, 'END') OR starts_with(message, 'REPORT')
                THEN nullif(regexp_extract(message, 'RequestId: ([0-9A-Za-z-]{36})', 1), '')
              WHEN starts_with(message, '[') THEN nullif(split_part(message, chr(9), 3), '') END AS request_id,
         CASE WHEN starts_with(message, 'REPORT') THEN TRY_CAST(nullif(regexp_extract(message, 'Duration: ([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) END AS ms,
         ((stage = 'ingest' AND contains(message, 'IngestionError'))
          OR (stage = 'transform' AND contains(message, 'TransformationError'))
          OR (stage = 'load' AND contains(message, 'LoadError'))) AS err
  FROM l)
SELECT stage, request_id, min(ts) AS started_at, max(ts) AS ended_at, max(ms) AS duration_ms,
       bool_or(err) AS failed, CAST(count(*) AS BIGINT) AS line_count
FROM r WHERE request_id IS NOT NULL GROUP BY ALL
