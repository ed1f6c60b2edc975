-- Purchase events and US-dollar revenue per catalog category and week.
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
fixings AS (
    SELECT currency, rate_date, arg_max(units_per_usd, published_at) AS units_per_usd FROM fx_rates GROUP BY currency, rate_date
),
converted AS (
    SELECT p.*,
           CASE WHEN p.currency = 'USD' THEN 1.0
                ELSE (SELECT arg_max(f.units_per_usd, f.rate_date) FROM fixings f
                      WHERE f.currency = p.currency AND f.rate_date <= p.event_date) END AS rate
    FROM purchases p
)
SELECT c.category, p.week, count(*)::BIGINT AS purchases, sum(p.amount / p.rate) AS revenue_usd,
       count(*) FILTER (WHERE c.product IS NULL)::BIGINT AS unknown_product
FROM converted p LEFT JOIN product_catalog c ON c.product = p.product
GROUP BY c.category, p.week
