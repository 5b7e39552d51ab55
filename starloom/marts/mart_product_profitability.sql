SELECT department_name, category_name,
       count(*) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       {{money_sum; sales}} AS total_revenue,
       {{money_sum; profit}} AS total_profit,
       {{mean; profit; 2}} AS avg_profit_per_order,
       {{mean_percent; profit_ratio}} AS avg_margin_pct,
       {{mean_percent; discount_rate}} AS avg_discount_pct
FROM wh_fact_orders JOIN wh_dim_product USING (product_sk)
GROUP BY ALL
