-- Per UTC day, the devices active on that day, in the last 7 days and in the last 28 days.
WITH active AS (
    SELECT DISTINCT user_pseudo_id AS device, CAST(epoch_ms(event_timestamp) AS DATE) AS day FROM web_events
    WHERE abs(epoch_us(ingested_at) / 1000 - event_timestamp) <= 30 * 86400000::BIGINT
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active)
SELECT d.day,
       count(DISTINCT device) FILTER (WHERE a.day = d.day)::BIGINT AS devices_1d,
       count(DISTINCT device) FILTER (WHERE a.day > d.day - 7)::BIGINT AS devices_7d,
       count(DISTINCT device)::BIGINT AS devices_28d
FROM days d LEFT JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
