-- Sessions per device split at inactivity gaps over 30 minutes.
WITH r AS (
    SELECT user_pseudo_id, event_timestamp AS ts, session_id,
           lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS prev
    FROM web_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
),
g AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_pseudo_id ORDER BY ts, prev NULLS FIRST ROWS UNBOUNDED PRECEDING) AS n
    FROM r
)
SELECT user_pseudo_id, min(ts) AS start_ms, max(ts) AS end_ms, count(*)::BIGINT AS events,
       count(DISTINCT session_id)::BIGINT AS tracker_sessions
FROM g GROUP BY user_pseudo_id, n
