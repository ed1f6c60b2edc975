-- Every purchase that can be booked, once, with its category and dollar amount.
WITH known AS (
    SELECT 'product' AS key, product AS known FROM product_catalog
    UNION SELECT 'currency', 'USD'
    UNION SELECT 'currency', currency FROM fx_rates
),
alike AS (
    SELECT key, lower(regexp_replace(known, '[^A-Za-z0-9]', '', 'g')) AS spelling, min(known) AS known
    FROM known GROUP BY ALL
),
once AS (
    SELECT event_timestamp, event_name, event_params, user_id, user_pseudo_id, session_id, event_date, platform
    FROM web_events WHERE len(list_filter(event_params, lambda p: p.key = 'amount')) > 0 GROUP BY ALL
),
sent AS (
    SELECT event_timestamp, user_pseudo_id, session_id,
           list_filter(event_params, lambda p: p.key = 'product')[1].value.string_value AS product_sent,
           list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency_sent,
           list_filter(list_transform(list_filter(event_params, lambda p: p.key = 'amount'),
               lambda p: coalesce(p.value.int_value, CASE WHEN regexp_full_match(p.value.string_value, '-?[0-9]+')
                                                          THEN try_cast(p.value.string_value AS INTEGER) END)),
               lambda n: n IS NOT NULL)[1] AS amount
    FROM once
),
repaired AS (
    SELECT s.*, coalesce(kp.known, ap.known, product_sent) AS product, coalesce(kc.known, ac.known, currency_sent) AS currency
    FROM sent s
    LEFT JOIN known kp ON kp.key = 'product' AND kp.known = product_sent
    LEFT JOIN known kc ON kc.key = 'currency' AND kc.known = currency_sent
    LEFT JOIN alike ap ON ap.key = 'product' AND ap.spelling = lower(regexp_replace(product_sent, '[^A-Za-z0-9]', '', 'g'))
    LEFT JOIN alike ac ON ac.key = 'currency' AND ac.spelling = lower(regexp_replace(currency_sent, '[^A-Za-z0-9]', '', 'g'))
),
fixings AS (
    SELECT currency, rate_date, arg_max(units_per_usd, published_at) AS units_per_usd FROM fx_rates GROUP BY currency, rate_date
),
rated AS (
    SELECT r.*, CASE WHEN r.currency = 'USD' THEN 1.0
                     ELSE (SELECT arg_max(f.units_per_usd, f.rate_date) FROM fixings f
                           WHERE f.currency = r.currency AND f.rate_date <= CAST(epoch_ms(r.event_timestamp) AS DATE)) END AS rate
    FROM repaired r
)
SELECT event_timestamp, user_pseudo_id, session_id, product, category, amount, currency, amount / rate AS usd_amount
FROM rated JOIN product_catalog USING (product)
WHERE event_timestamp IS NOT NULL AND amount IS NOT NULL AND rate IS NOT NULL
