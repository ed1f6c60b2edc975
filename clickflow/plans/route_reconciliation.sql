-- (step, week) pairs where the session route and the step-path route disagree.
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
first_ts AS (
    SELECT session_id, min(event_timestamp) AS t0 FROM flat GROUP BY session_id
),
kept AS (
    SELECT f.* FROM flat f JOIN first_ts s
      ON f.session_id IS NOT DISTINCT FROM s.session_id
     AND f.year IS NOT DISTINCT FROM year(epoch_ms(s.t0))
     AND f.week IS NOT DISTINCT FROM week(epoch_ms(s.t0))
),
sessions AS (
    SELECT session_id, week, year,
           first(user_pseudo_id ORDER BY event_timestamp NULLS LAST, user_pseudo_id NULLS FIRST) AS user_pseudo_id,
           list(string_value ORDER BY event_timestamp NULLS LAST, pos, string_value NULLS FIRST) FILTER (WHERE key = 'step') AS steps,
           string_agg(string_value, '' ORDER BY event_timestamp NULLS LAST, pos, string_value) FILTER (WHERE key = 'product') AS product,
           sum(int_value) FILTER (WHERE key = 'amount')::BIGINT AS amount,
           string_agg(string_value, '' ORDER BY event_timestamp NULLS LAST, pos, string_value) FILTER (WHERE key = 'currency') AS currency
    FROM kept GROUP BY session_id, year, week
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
s_pairs AS (SELECT week, steps, unnest(list_distinct(list_filter(steps, lambda x: x IS NOT NULL))) AS step FROM sessions WHERE steps IS NOT NULL),
s_counts AS (SELECT step, week, count(*)::BIGINT AS total, count(*) FILTER (WHERE steps[-1] = step)::BIGINT AS dropped FROM s_pairs GROUP BY step, week),
e_pairs AS (SELECT week, steps, unnest(list_distinct(list_filter(steps, lambda x: x IS NOT NULL))) AS step FROM paths),
e_counts AS (SELECT step, week, count(*)::BIGINT AS total, count(*) FILTER (WHERE steps[-1] = step)::BIGINT AS dropped FROM e_pairs GROUP BY step, week)
SELECT coalesce(s.step, e.step) AS step, CASE WHEN s.step IS NOT NULL THEN s.week ELSE e.week END AS week,
       s.total AS session_total, s.dropped AS session_dropped, e.total AS event_total, e.dropped AS event_dropped
FROM s_counts s FULL OUTER JOIN e_counts e ON s.step = e.step AND s.week IS NOT DISTINCT FROM e.week
WHERE s.total IS DISTINCT FROM e.total OR s.dropped IS DISTINCT FROM e.dropped
