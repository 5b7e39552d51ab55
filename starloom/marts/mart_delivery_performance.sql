SELECT market, order_region, shipping_mode, delivery_status,
       count(*) AS total_orders,
       CAST(sum(late_delivery_risk) AS BIGINT) AS late_orders,
       {{mean_percent; late_delivery_risk}} AS late_rate_pct,
       {{mean; delay_days; 2}} AS avg_delay_days,
       min(delay_days) AS min_delay_days, max(delay_days) AS max_delay_days
FROM wh_fact_orders
JOIN wh_dim_geography USING (geography_id)
JOIN wh_dim_shipping USING (shipping_id)
GROUP BY ALL
