-- The stored events: six conformed columns, every row kept.
SELECT event_timestamp, event_name, event_params, user_id, user_pseudo_id, session_id FROM web_events
