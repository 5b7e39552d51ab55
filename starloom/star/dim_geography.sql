WITH places AS (
    SELECT order_city, min(order_state) AS order_state, order_country, order_region,
           min(market) AS market,
           {{mean_coordinate; latitude}} AS latitude,
           {{mean_coordinate; longitude}} AS longitude
    FROM {{staged_lines}}
    WHERE order_city || order_country || order_region IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY order_country, order_region, order_city) AS geography_id, *
FROM places
