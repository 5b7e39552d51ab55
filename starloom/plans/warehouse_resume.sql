WITH wh_fact_orders AS {{fact_orders}},
     wh_dim_date AS {{dim_date}},
     wh_dim_geography AS {{dim_geography}}
SELECT year, month, market, total_orders, total_line_items, total_revenue, total_profit,
       late_deliveries
FROM {{mart_monthly_revenue}}
