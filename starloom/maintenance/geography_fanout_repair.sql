WITH members AS (
    SELECT *,
           if(order_city || order_country || order_region IS NULL, geography_id,
              min(geography_id) OVER (PARTITION BY order_city, order_country, order_region))
               AS survivor,
           (SELECT count(*) FROM wh_fact_orders f WHERE f.geography_id = g.geography_id) AS facts
    FROM wh_dim_geography g
)
SELECT survivor AS geography_id, order_city, min(order_state) AS order_state, order_country,
       order_region, min(market) AS market,
       CAST({{mean; latitude; 4}} AS DECIMAL(9, 4)) AS latitude,
       CAST({{mean; longitude; 4}} AS DECIMAL(9, 4)) AS longitude,
       count(*) AS merged_rows,
       CAST(sum(facts) AS BIGINT) AS fact_count,
       CAST(sum(if(members.geography_id = survivor, 0, facts)) AS BIGINT) AS moved_facts
FROM members
GROUP BY survivor, order_city, order_country, order_region
