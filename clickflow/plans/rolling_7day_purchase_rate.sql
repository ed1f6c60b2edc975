-- Purchase share of sessions over a sliding seven-day window of start days.
WITH s AS (
    SELECT session_id, CAST(epoch_ms(min(event_timestamp)) AS DATE) AS day,
           bool_or(coalesce(len(list_filter(event_params, lambda p: p.key = 'step' AND p.value.string_value = 'purchase')) > 0, false)) AS bought
    FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING min(event_timestamp) IS NOT NULL
),
days AS (SELECT DISTINCT day FROM s)
SELECT d.day, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE s.bought)::BIGINT AS purchasing,
       (count(*) FILTER (WHERE s.bought))::DOUBLE / count(*) * 100 AS purchase_rate
FROM days d JOIN s ON s.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day
