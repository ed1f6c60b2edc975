-- Product codes not in the catalog, and whether a tidied form matches.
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
SELECT f.string_value AS product, count(*)::BIGINT AS rows, count(DISTINCT f.session_id)::BIGINT AS sessions,
       bool_or(EXISTS (SELECT 1 FROM product_catalog c WHERE c.product = upper(trim(f.string_value, ' ')))) AS near_match
FROM flat f
WHERE f.key = 'product' AND f.string_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product = f.string_value)
GROUP BY f.string_value
