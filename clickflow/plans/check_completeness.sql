-- Missing values per required event column; an empty parameter list counts.
SELECT 'event_timestamp' AS column_name, count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS violations FROM web_events
UNION ALL SELECT 'event_name', count(*) FILTER (WHERE event_name IS NULL)::BIGINT FROM web_events
UNION ALL SELECT 'event_params', count(*) FILTER (WHERE event_params IS NULL OR len(event_params) = 0)::BIGINT FROM web_events
UNION ALL SELECT 'user_pseudo_id', count(*) FILTER (WHERE user_pseudo_id IS NULL)::BIGINT FROM web_events
UNION ALL SELECT 'session_id', count(*) FILTER (WHERE session_id IS NULL)::BIGINT FROM web_events
