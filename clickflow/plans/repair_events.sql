-- Every event, with steps, products and currencies in their known spelling and amounts sent as text as numbers.
WITH known AS (
    SELECT 'step' AS key, step AS known FROM funnel_steps
    UNION SELECT 'product', product FROM product_catalog
    UNION SELECT 'currency', 'USD'
    UNION SELECT 'currency', currency FROM fx_rates
),
alike AS (
    SELECT key, lower(regexp_replace(known, '[^A-Za-z0-9]', '', 'g')) AS spelling, min(known) AS known
    FROM known GROUP BY ALL
),
numbered AS (SELECT row_number() OVER () AS id, * FROM web_events),
params AS (
    SELECT id, unnest(event_params) AS p, generate_subscripts(event_params, 1) AS pos FROM numbered
),
repaired AS (
    SELECT id, pos, p.key AS key,
           p.key = 'amount' AND p.value.int_value IS NULL
               AND regexp_full_match(p.value.string_value, '-?[0-9]+')
               AND try_cast(p.value.string_value AS INTEGER) IS NOT NULL AS sent_as_text,
           p.value.int_value AS number, p.value.string_value AS text,
           CASE WHEN k.known IS NULL AND a.spelling != '' THEN a.known END AS other
    FROM params
    LEFT JOIN known k ON k.key = p.key AND k.known = p.value.string_value
    LEFT JOIN alike a ON a.key = p.key
        AND a.spelling = lower(regexp_replace(p.value.string_value, '[^A-Za-z0-9]', '', 'g'))
),
lists AS (
    SELECT id, list({'key': key, 'value': {
        'int_value': CASE WHEN sent_as_text THEN try_cast(text AS INTEGER) ELSE number END,
        'string_value': CASE WHEN sent_as_text THEN NULL ELSE coalesce(other, text) END}} ORDER BY pos) AS event_params
    FROM repaired GROUP BY id
)
SELECT event_timestamp, event_name, coalesce(l.event_params, n.event_params) AS event_params,
       user_id, user_pseudo_id, session_id
FROM numbered n LEFT JOIN lists l USING (id)
