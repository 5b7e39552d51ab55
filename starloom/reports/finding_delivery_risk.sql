SELECT grouping(shipping_mode) = 1 AS is_total, shipping_mode, count(*) AS line_count,
       CAST(sum(late_delivery_risk) AS BIGINT) AS late_lines,
       {{mean_percent; late_delivery_risk}} AS late_rate_pct,
       {{mean; delay_days; 2}} AS avg_delay_days
FROM wh_fact_orders LEFT JOIN wh_dim_shipping USING (shipping_id)
GROUP BY ROLLUP (shipping_mode)
HAVING count(*) > 0
