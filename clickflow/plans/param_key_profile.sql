-- Occurrences and value slots per parameter key.
WITH exploded AS (
    SELECT event_timestamp, event_name, user_id, user_pseudo_id, session_id,
           unnest(event_params) AS p, generate_subscripts(event_params, 1) AS pos
    FROM web_events
),
flat AS (
    SELECT event_timestamp, event_name, p.key AS key, p.value.int_value AS int_value,
           p.value.string_value AS string_value, user_id, user_pseudo_id, session_id, pos,
           week(epoch_ms(event_timestamp))::BIGINT AS week, year(epoch_ms(event_timestamp))::BIGINT AS year
    FROM exploded
)
SELECT key, count(*)::BIGINT AS rows, count(int_value)::BIGINT AS int_rows, count(string_value)::BIGINT AS string_rows,
       count(*) FILTER (WHERE int_value IS NULL AND string_value IS NULL)::BIGINT AS empty_rows,
       count(DISTINCT session_id)::BIGINT AS sessions
FROM flat GROUP BY key
