-- Step values outside the funnel vocabulary and the step each tidies to.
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
SELECT f.string_value AS raw_step, count(*)::BIGINT AS rows,
       min((SELECT s.step FROM funnel_steps s WHERE s.step = lower(trim(f.string_value, ' ')))) AS canonical
FROM flat f
WHERE f.key = 'step' AND f.string_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM funnel_steps s WHERE s.step = f.string_value)
GROUP BY f.string_value
