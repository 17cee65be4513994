-- Runs none of whose end lines reached the log in time.
WITH starts AS (SELECT stage, substr(message, 18, 36) AS request_id, min(ts) AS started_at
  FROM run_log WHERE starts_with(message, 'START RequestId: ') GROUP BY ALL),
due AS (SELECT *, started_at + CASE stage WHEN 'ingest' THEN INTERVAL 60 SECOND WHEN 'transform' THEN INTERVAL 120 SECOND
    WHEN 'load' THEN INTERVAL 900 SECOND END AS due_at FROM starts)
SELECT * FROM due WHERE due_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM run_log l WHERE l.stage = due.stage
  AND starts_with(l.message, 'END RequestId: ') AND substr(l.message, 16, 36) = due.request_id AND l.ingested_at <= due.due_at)
