WITH lines AS (
    SELECT *, if(order_city || order_country || order_region IS NULL, NULL,
                 dense_rank() OVER (ORDER BY order_city, order_country, order_region)) AS place
    FROM {{staged_lines}}
), variants(candidate, lookup_key, variant) AS (
    SELECT 'geography_key', place, 1 FROM lines
    UNION ALL
    SELECT 'geography_state', place, dense_rank() OVER (ORDER BY order_state, market) FROM lines
    UNION ALL
    SELECT 'geography_coordinates', place,
           dense_rank() OVER (ORDER BY latitude, longitude) FROM lines
    UNION ALL
    SELECT 'customer_distinct', customer_id,
           dense_rank() OVER (ORDER BY customer_segment, customer_city, customer_zipcode) FROM lines
    UNION ALL
    SELECT 'product_distinct', product_card_id,
           dense_rank() OVER (ORDER BY category_name, product_price) FROM lines
), matched AS (
    SELECT *, count(DISTINCT variant) OVER (PARTITION BY candidate, lookup_key) AS matches
    FROM variants
    WHERE lookup_key IS NOT NULL
)
SELECT candidate,
       count(DISTINCT lookup_key || '/' || variant) AS dimension_rows,
       count(DISTINCT lookup_key) AS lookup_keys,
       count(DISTINCT lookup_key) FILTER (matches > 1) AS repeated_keys,
       coalesce(max(matches), 0) AS max_matches,
       CAST(coalesce(sum(matches), 0) AS BIGINT) AS joined_rows
FROM unnest(['geography_key', 'geography_state', 'geography_coordinates', 'customer_distinct',
             'product_distinct']) candidates(candidate)
LEFT JOIN matched USING (candidate)
GROUP BY candidate
