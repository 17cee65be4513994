-- Each run compared with every run of its stage in the 24 hours before it.
WITH lines AS (SELECT stage, substr(message, 19, 36) AS request_id, ts,
    TRY_CAST(regexp_extract(substr(message, instr(message, 'Duration: ')), '^Duration: ([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(18,2)) AS ms
  FROM run_log WHERE starts_with(message, 'REPORT RequestId: ')),
runs AS (SELECT * FROM lines WHERE ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stage, request_id ORDER BY ts DESC, ms DESC) = 1),
recent AS (SELECT r.stage, r.request_id, r.ts, r.ms, quantile_disc(b.ms, 0.5) AS median
  FROM runs r JOIN runs b ON b.stage = r.stage AND b.ts < r.ts AND b.ts >= r.ts - INTERVAL 24 HOUR GROUP BY ALL)
SELECT stage, request_id, ts AS reported_at, ms AS duration_ms, median AS recent_median_ms
FROM recent WHERE ms > 1.5 * median
