-- Conversion of every step per week over step paths, no year.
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
step_rows AS (SELECT * FROM flat WHERE key = 'step'),
first_step AS (SELECT session_id, min(event_timestamp) AS t0 FROM step_rows GROUP BY session_id),
paths AS (
    SELECT r.session_id, r.week,
           list(r.string_value ORDER BY r.event_timestamp NULLS LAST, r.pos, r.string_value NULLS FIRST) AS steps
    FROM step_rows r JOIN first_step s
      ON r.session_id IS NOT DISTINCT FROM s.session_id
     AND r.week IS NOT DISTINCT FROM week(epoch_ms(s.t0))
    GROUP BY r.session_id, r.week
),
pairs AS (
    SELECT week, steps, unnest(list_distinct(list_filter(steps, lambda x: x IS NOT NULL))) AS step FROM paths
),
counts AS (
    SELECT step, week, count(*)::BIGINT AS total,
           count(*) FILTER (WHERE steps[-1] = step)::BIGINT AS dropped
    FROM pairs GROUP BY step, week
)
SELECT total, dropped, round((total::DOUBLE - dropped::DOUBLE) / total::DOUBLE * 100, 2) AS conversion_rate, step, week
FROM counts
