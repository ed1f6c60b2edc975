-- Funnel parameters whose value is missing or in the wrong slot, per key.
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
SELECT k.key, count(f.key)::BIGINT AS violations
FROM (VALUES ('step'), ('product'), ('amount'), ('currency')) AS k(key)
LEFT JOIN flat f ON f.key = k.key AND (
    (f.key IN ('step', 'product', 'currency') AND (f.string_value IS NULL OR f.int_value IS NOT NULL))
 OR (f.key = 'amount' AND (f.int_value IS NULL OR f.string_value IS NOT NULL)))
GROUP BY k.key
