SELECT market, shipping_mode, late_rate_pct, avg_delay_days,
       rank() OVER (ORDER BY late_rate_pct DESC NULLS FIRST) AS place
FROM {{mart_delivery_performance}}
