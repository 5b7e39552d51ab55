WITH modes AS (
    SELECT shipping_mode,
           CAST(sum(total_orders) AS BIGINT) AS total_orders,
           CAST(sum(late_orders) AS BIGINT) AS late_orders,
           {{mean; late_rate_pct; 1}} AS late_rate_pct,
           {{mean; avg_delay_days; 2}} AS avg_delay
    FROM {{mart_delivery_performance}}
    GROUP BY shipping_mode
)
SELECT *, rank() OVER (ORDER BY late_rate_pct DESC NULLS FIRST) AS place FROM modes
