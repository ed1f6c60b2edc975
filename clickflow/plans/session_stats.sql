-- Per session: events, first and last time, duration, devices, weeks.
SELECT session_id, count(*)::BIGINT AS events, min(event_timestamp) AS first_ms, max(event_timestamp) AS last_ms,
       max(event_timestamp) - min(event_timestamp) AS duration_ms,
       count(DISTINCT user_pseudo_id)::BIGINT AS devices,
       count(DISTINCT CASE WHEN event_timestamp IS NOT NULL
             THEN struct_pack(y := year(epoch_ms(event_timestamp)), w := week(epoch_ms(event_timestamp))) END)::BIGINT AS weeks
FROM web_events GROUP BY session_id
