WITH memberships AS (
    SELECT CAST(order_date_dateorders AS DATE) - CAST(unnest(range(7)) AS INTEGER) AS window_start,
           shipping_mode, late_delivery_risk,
           CAST(days_for_shipping_real AS BIGINT) - days_for_shipment_scheduled AS delay
    FROM {{first_deliveries}}
    WHERE is_first AND order_item_id IS NOT NULL AND order_date_dateorders IS NOT NULL
)
SELECT window_start, shipping_mode, count(*) AS line_count,
       CAST(sum(late_delivery_risk) AS BIGINT) AS late_lines,
       {{mean_percent; late_delivery_risk}} AS late_rate_pct,
       {{mean; delay; 2}} AS avg_delay_days
FROM memberships
GROUP BY ALL
