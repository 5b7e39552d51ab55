SELECT year, month, trim(month_name, ' ') AS month_name, quarter, market,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_line_items,
       {{money_sum; sales}} AS total_revenue,
       {{money_sum; profit}} AS total_profit,
       {{mean_percent; profit_ratio}} AS avg_margin_pct,
       {{mean_percent; discount_rate}} AS avg_discount_pct,
       CAST(sum(late_delivery_risk) AS BIGINT) AS late_deliveries
FROM {{dated_market_facts}}
GROUP BY ALL
