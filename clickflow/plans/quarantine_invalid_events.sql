-- Events breaking a rule, tagged with the first rule broken.
WITH t AS (
    SELECT event_timestamp, event_name, event_params, user_id, user_pseudo_id, session_id,
           CASE WHEN event_timestamp IS NULL THEN 'null_timestamp'
                WHEN session_id IS NULL THEN 'null_session'
                WHEN event_params IS NULL OR len(event_params) = 0 THEN 'no_params'
                WHEN len(list_filter(event_params, lambda p:
                        (p.key IN ('step', 'product', 'currency') AND (p.value.string_value IS NULL OR p.value.int_value IS NOT NULL))
                     OR (p.key = 'amount' AND (p.value.int_value IS NULL OR p.value.string_value IS NOT NULL)))) > 0 THEN 'misplaced_value'
                WHEN len(list_filter(event_params, lambda p: p.key = 'amount' AND p.value.int_value < 0)) > 0 THEN 'negative_amount'
           END AS reason
    FROM web_events
)
SELECT * FROM t WHERE reason IS NOT NULL
