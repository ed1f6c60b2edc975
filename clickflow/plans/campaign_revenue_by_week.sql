-- Purchases and dollar revenue per week and the campaign source of the device's last touch within 30 days.
WITH located AS (
    SELECT user_pseudo_id, event_timestamp,
           list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url
    FROM web_events WHERE event_timestamp IS NOT NULL
),
touches AS (
    SELECT user_pseudo_id, event_timestamp,
           list_filter(string_split(string_split(substr(url, strpos(url, '?') + 1), '#')[1], '&'),
                       lambda part: starts_with(part, 'utm_source=') AND len(part) > 11)[1][12:] AS source
    FROM located WHERE contains(url, '?')
),
purchases AS (
    SELECT row_number() OVER () AS id, user_pseudo_id, event_timestamp,
           list_filter(event_params, lambda p: p.key = 'amount' AND p.value.int_value IS NOT NULL)[1].value.int_value AS amount,
           list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency
    FROM web_events
    WHERE len(list_filter(event_params, lambda p: p.key = 'amount' AND p.value.int_value IS NOT NULL)) > 0
),
credited AS (
    SELECT p.id, first(t.source ORDER BY t.event_timestamp DESC, t.source) AS source
    FROM purchases p JOIN touches t ON t.user_pseudo_id = p.user_pseudo_id AND t.source IS NOT NULL
        AND t.event_timestamp BETWEEN p.event_timestamp - 30 * 86400000::BIGINT AND p.event_timestamp
    GROUP BY p.id
),
fixings AS (
    SELECT currency, rate_date, arg_max(units_per_usd, published_at) AS units_per_usd FROM fx_rates GROUP BY currency, rate_date
),
rated AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1.0
                     ELSE (SELECT arg_max(f.units_per_usd, f.rate_date) FROM fixings f
                           WHERE f.currency = p.currency AND f.rate_date <= CAST(epoch_ms(p.event_timestamp) AS DATE)) END AS rate
    FROM purchases p
)
SELECT source, week(epoch_ms(event_timestamp))::BIGINT AS week, count(*)::BIGINT AS purchases,
       sum(amount / rate) AS revenue_usd, count(*) FILTER (WHERE rate IS NULL)::BIGINT AS unconverted
FROM rated LEFT JOIN credited USING (id) GROUP BY source, week
