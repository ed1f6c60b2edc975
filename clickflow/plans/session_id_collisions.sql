-- Session ids carried by more than one device.
SELECT session_id, count(DISTINCT user_pseudo_id)::BIGINT AS devices, count(*)::BIGINT AS events
FROM web_events WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT user_pseudo_id) > 1
