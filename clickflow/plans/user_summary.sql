-- Per device: events, sessions, activity, purchasing sessions and amount.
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
ev AS (
    SELECT user_pseudo_id, count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions,
           min(event_timestamp) AS first_ms, max(event_timestamp) AS last_ms
    FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
),
fl AS (
    SELECT user_pseudo_id,
           count(DISTINCT session_id) FILTER (WHERE key = 'step' AND string_value = 'purchase')::BIGINT AS purchase_sessions,
           sum(int_value) FILTER (WHERE key = 'amount')::BIGINT AS amount
    FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
)
SELECT ev.user_pseudo_id, events, sessions, first_ms, last_ms, coalesce(purchase_sessions, 0) AS purchase_sessions, amount
FROM ev LEFT JOIN fl USING (user_pseudo_id)
