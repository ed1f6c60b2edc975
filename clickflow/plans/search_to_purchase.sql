-- Per search term, the sessions that searched for it and then viewed or bought something.
WITH timed AS (
    SELECT session_id, event_timestamp AS ms, event_name, event_params FROM web_events
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
),
params AS (SELECT session_id, ms, unnest(event_params) AS p FROM timed),
terms AS (
    SELECT session_id, ms, regexp_replace(lower(p.value.string_value), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS term
    FROM params WHERE p.key = 'search_term' AND p.value.string_value IS NOT NULL
),
searches AS (SELECT session_id, term, min(ms) AS ms FROM terms WHERE term <> '' GROUP BY session_id, term)
SELECT term, count(*)::BIGINT AS searching_sessions,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM timed t WHERE t.session_id = s.session_id AND t.ms >= s.ms AND t.event_name = 'view_item'
       ))::BIGINT AS viewing_sessions,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM params b WHERE b.session_id = s.session_id AND b.ms >= s.ms
           AND b.p.key = 'amount' AND b.p.value.int_value IS NOT NULL
       ))::BIGINT AS buying_sessions
FROM searches s GROUP BY term
