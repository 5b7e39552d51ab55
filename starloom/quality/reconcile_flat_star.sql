WITH views AS (
    SELECT market, CAST(year(order_date_dateorders) AS INTEGER) AS year, customer_segment,
           1 AS flat_line
    FROM {{staged_lines}}
    WHERE order_date_dateorders IS NOT NULL
    UNION ALL BY NAME
    FROM {{market_segment_flat}}
    UNION ALL BY NAME
    SELECT market, year, segment AS customer_segment, 1 AS star_line, sales
    FROM {{fact_orders}}
    JOIN {{dim_date}} USING (date_id)
    JOIN {{dim_geography}} USING (geography_id)
    JOIN {{dim_customer}} USING (customer_sk)
)
SELECT market, year, customer_segment,
       count(flat_line) AS flat_lines, count(star_line) AS star_lines,
       {{money_sum; coalesce(revenue, 0)}} AS flat_revenue,
       {{money_sum; coalesce(sales, 0)}} AS star_revenue,
       CAST(star_revenue - flat_revenue AS DECIMAL(22, 2)) AS difference
FROM views
GROUP BY market, year, customer_segment
