-- Funnel figures of each week from the rows that had arrived a day after its end, next to those from all rows.
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', epoch_ms(event_timestamp)) AS monday FROM web_events WHERE event_timestamp IS NOT NULL
),
arrived AS (
    SELECT monday, event_timestamp, event_params, session_id FROM weeks JOIN web_events
        ON epoch_ms(epoch_ms(ingested_at)) < monday + INTERVAL 8 DAY
    UNION ALL SELECT NULL, event_timestamp, event_params, session_id FROM web_events
),
steps AS (
    SELECT monday, session_id, event_timestamp, unnest(event_params) AS p, generate_subscripts(event_params, 1) AS pos FROM arrived
),
dated AS (
    SELECT monday, session_id, date_trunc('week', epoch_ms(event_timestamp)) AS week_start, event_timestamp, pos, p,
           date_trunc('week', epoch_ms(min(event_timestamp) OVER (PARTITION BY monday, session_id))) AS kept
    FROM steps
),
sessions AS (
    SELECT monday, session_id, week_start,
           list(p.value.string_value ORDER BY event_timestamp, pos, p.value.string_value NULLS FIRST) AS steps
    FROM dated WHERE week_start = kept AND p.key = 'step' AND (monday IS NULL OR monday = week_start)
    GROUP BY ALL
),
pairs AS (
    SELECT monday IS NULL AS final, week_start, steps, unnest(list_distinct(list_filter(steps, lambda s: s IS NOT NULL))) AS step
    FROM sessions
),
figures AS (
    SELECT final, week_start, step, count(*)::BIGINT AS total, count(*) FILTER (WHERE steps[-1] = step) AS dropped
    FROM pairs GROUP BY ALL
)
SELECT step, isoyear(week_start)::BIGINT AS year, week(week_start)::BIGINT AS week,
       coalesce(sum(total) FILTER (WHERE NOT final), 0)::BIGINT AS published_total,
       coalesce(sum(total) FILTER (WHERE final), 0)::BIGINT AS final_total,
       round(max((total - dropped) / total * 100) FILTER (WHERE NOT final), 2) AS published_rate,
       round(max((total - dropped) / total * 100) FILTER (WHERE final), 2) AS final_rate
FROM figures GROUP BY ALL
