-- The 100 sessions with the most events.
WITH s AS (
    SELECT session_id, count(*)::BIGINT AS events, count(DISTINCT user_pseudo_id)::BIGINT AS devices
    FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY events DESC, session_id ASC)::INTEGER AS rank, session_id, events, devices FROM s
) WHERE rank <= 100
