-- Weekly product revenue over the session table, weeks 1 to 5 only.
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
)
SELECT product, week, count(*)::BIGINT AS purchases, sum(amount)::BIGINT AS revenue
FROM sessions WHERE product IS NOT NULL AND week BETWEEN 1 AND 5
GROUP BY product, week
ORDER BY week, product
