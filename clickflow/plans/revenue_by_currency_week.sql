-- Purchase events and unconverted amounts per currency code and week.
WITH purchases AS (
    SELECT event_timestamp, session_id, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'product')[1].value.string_value AS product,
           list_filter(event_params, lambda p: p.key = 'amount' AND p.value.int_value IS NOT NULL)[1].value.int_value::BIGINT AS amount,
           list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
           week(epoch_ms(event_timestamp))::BIGINT AS week,
           CAST(epoch_ms(event_timestamp) AS DATE) AS event_date
    FROM web_events
    WHERE len(list_filter(event_params, lambda p: p.key = 'amount' AND p.value.int_value IS NOT NULL)) > 0
)
SELECT currency, week, count(*)::BIGINT AS purchases, sum(amount)::BIGINT AS amount,
       count(*) FILTER (WHERE amount < 0)::BIGINT AS negative_amounts
FROM purchases GROUP BY currency, week
