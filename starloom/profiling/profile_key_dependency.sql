SELECT order_city, order_country, order_region, count(*) AS line_count,
       count(DISTINCT order_state) AS state_count, count(DISTINCT market) AS market_count,
       min(order_state) AS least_state, max(order_state) AS greatest_state
FROM {{staged_lines}}
WHERE order_city || order_country || order_region IS NOT NULL
GROUP BY ALL
HAVING greatest(state_count, market_count) > 1
