-- One row per group of copies, first arrival kept.
SELECT event_timestamp, event_name, event_params, user_id, user_pseudo_id, session_id, event_date, platform,
       min(ingested_at) AS ingested_at
FROM web_events GROUP BY ALL
