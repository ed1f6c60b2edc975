-- Revenue per ISO year-week next to the preceding week's.
WITH purchases AS (
    SELECT event_timestamp, session_id, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'product')[1].value.string_value AS product,
           list_filter(event_params, lambda p: p.key = 'amount' AND p.value.int_value IS NOT NULL)[1].value.int_value::BIGINT AS amount,
           list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
           week(epoch_ms(event_timestamp))::BIGINT AS week,
           CAST(epoch_ms(event_timestamp) AS DATE) AS event_date
    FROM web_events
    WHERE len(list_filter(event_params, lambda p: p.key = 'amount' AND p.value.int_value IS NOT NULL)) > 0
),
weekly AS (
    SELECT isoyear(event_date)::BIGINT AS iso_year, week(event_date)::BIGINT AS week,
           min(event_date - CAST(isodow(event_date) - 1 AS INTEGER)) AS monday, sum(amount)::BIGINT AS revenue
    FROM purchases WHERE event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT w.iso_year, w.week, w.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL ELSE (w.revenue - p.revenue)::DOUBLE / p.revenue * 100 END AS change_pct
FROM weekly w LEFT JOIN weekly p ON p.monday = w.monday - 7
