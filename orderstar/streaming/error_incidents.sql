-- Error lines of each stage grouped into incidents split by quiet gaps over 30 minutes.
WITH e AS (
  SELECT stage, ts, nullif(split_part(message, chr(9), 3), '') AS rid FROM run_log
  WHERE (stage = 'ingest' AND contains(message, 'IngestionError'))
     OR (stage = 'transform' AND contains(message, 'TransformationError'))
     OR (stage = 'load' AND contains(message, 'LoadError'))),
g AS (SELECT *, lag(ts) OVER (PARTITION BY stage ORDER BY ts) AS prev FROM e),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY stage ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inc FROM g)
SELECT stage, min(ts) AS incident_start, max(ts) AS incident_end, CAST(count(*) AS BIGINT) AS error_count,
       CAST(count(DISTINCT rid) AS BIGINT) AS runs
FROM n GROUP BY stage, inc
