-- Amount rows paired with product rows of the same session; per product and amount week.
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
SELECT p.string_value AS product, sum(a.int_value)::BIGINT AS revenue, count(*)::BIGINT AS purchases, a.week
FROM flat a JOIN flat p ON a.session_id = p.session_id
WHERE a.key = 'amount' AND p.key = 'product'
GROUP BY p.string_value, a.week
