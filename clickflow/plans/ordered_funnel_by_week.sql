-- Sessions reaching each funnel step after all earlier ones, per week.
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
funnel AS (SELECT list(step ORDER BY position) AS f FROM funnel_steps),
depth AS (
    SELECT s.week,
           list_reduce(coalesce(s.steps, [])::VARCHAR[],
                       lambda acc, x: CASE WHEN acc < len(funnel.f) AND x = funnel.f[acc + 1] THEN acc + 1 ELSE acc END, 0) AS d
    FROM sessions s, funnel
),
weeks AS (SELECT DISTINCT week FROM sessions),
counts AS (
    SELECT w.week, fs.step, fs.position::INTEGER AS position,
           (SELECT count(*) FROM depth d WHERE d.week IS NOT DISTINCT FROM w.week AND d.d >= fs.position)::BIGINT AS sessions
    FROM weeks w, funnel_steps fs
)
SELECT c.week, c.step, c.position, c.sessions,
       CASE WHEN p.sessions IS NULL OR p.sessions = 0 THEN NULL ELSE c.sessions::DOUBLE / p.sessions * 100 END AS pct_of_previous,
       CASE WHEN f.sessions = 0 THEN NULL ELSE c.sessions::DOUBLE / f.sessions * 100 END AS pct_of_first
FROM counts c
LEFT JOIN counts p ON p.week IS NOT DISTINCT FROM c.week AND p.position = c.position - 1
JOIN counts f ON f.week IS NOT DISTINCT FROM c.week AND f.position = 1
