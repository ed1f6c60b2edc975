-- Events and devices per event name and UTC event-time hour.
SELECT make_timestamp((event_timestamp // 3600000) * 3600000 * 1000) AS hour_start, event_name,
       count(*)::BIGINT AS events, count(DISTINCT user_pseudo_id)::BIGINT AS devices
FROM web_events WHERE event_timestamp IS NOT NULL
GROUP BY ALL
