SELECT *, false AS is_new FROM wh_dim_geography
UNION ALL
SELECT (SELECT coalesce(max(geography_id), 0) FROM wh_dim_geography)
           + row_number() OVER (ORDER BY geography_id),
       * EXCLUDE (geography_id), true
FROM {{dim_geography}} ANTI JOIN wh_dim_geography USING (order_city, order_country, order_region)
