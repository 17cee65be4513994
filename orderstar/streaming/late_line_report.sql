-- Lines, lines more than a minute late and the greatest lag per stage and hour.
SELECT stage, date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 60000000) AS BIGINT) AS late_count,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000) AS BIGINT) AS max_lag_ms
FROM run_log GROUP BY ALL
