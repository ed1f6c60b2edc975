-- Per UTC arrival day: rows, timeless rows, rows over 24 hours late, rows from clocks ahead.
WITH r AS (
    SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date, event_timestamp,
           epoch_ms(ingested_at) - event_timestamp AS late
    FROM web_events
)
SELECT arrival_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS null_time_rows,
       count(*) FILTER (WHERE late > 24 * 3600000)::BIGINT AS late_rows, count(*) FILTER (WHERE late < 0)::BIGINT AS future_rows,
       max(late)::BIGINT AS max_lateness_ms
FROM r GROUP BY arrival_date
