-- Purchasing sessions and revenue per product string and week, over whole sessions.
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
),
whole AS (
    SELECT session_id,
           week(epoch_ms(min(event_timestamp)))::BIGINT AS week,
           string_agg(string_value, '' ORDER BY event_timestamp NULLS LAST, pos, string_value) FILTER (WHERE key = 'product') AS product,
           sum(int_value) FILTER (WHERE key = 'amount')::BIGINT AS amount
    FROM flat GROUP BY session_id
)
SELECT product, week, count(*)::BIGINT AS purchases, sum(amount)::BIGINT AS revenue
FROM whole WHERE product IS NOT NULL
GROUP BY product, week
ORDER BY week, product
