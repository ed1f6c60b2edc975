-- Conformed events with calendar year and ISO week.
SELECT event_timestamp, event_name, event_params, user_id, user_pseudo_id, session_id,
       year(epoch_ms(event_timestamp))::BIGINT AS year, week(epoch_ms(event_timestamp))::BIGINT AS week
FROM web_events
