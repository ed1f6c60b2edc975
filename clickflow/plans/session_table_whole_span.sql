-- One row per session over all its rows, in the week of its earliest event.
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
SELECT session_id,
       first(user_pseudo_id ORDER BY event_timestamp NULLS LAST, user_pseudo_id NULLS FIRST) AS user_pseudo_id,
       week(epoch_ms(min(event_timestamp)))::BIGINT AS week,
       year(epoch_ms(min(event_timestamp)))::BIGINT AS year,
       list(string_value ORDER BY event_timestamp NULLS LAST, pos, string_value NULLS FIRST) FILTER (WHERE key = 'step') AS steps,
       string_agg(string_value, '' ORDER BY event_timestamp NULLS LAST, pos, string_value) FILTER (WHERE key = 'product') AS product,
       sum(int_value) FILTER (WHERE key = 'amount')::BIGINT AS amount,
       string_agg(string_value, '' ORDER BY event_timestamp NULLS LAST, pos, string_value) FILTER (WHERE key = 'currency') AS currency
FROM flat GROUP BY session_id
