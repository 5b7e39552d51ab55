SELECT category_name, count(*) AS line_count,
       {{money_sum; sales}} AS total_revenue,
       {{money_sum; profit}} AS total_profit,
       {{mean; profit; 2}} AS avg_profit,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY total_profit DESC NULLS LAST) AS profit_rank,
       rank() OVER (ORDER BY avg_profit DESC NULLS LAST) AS avg_profit_rank
FROM wh_fact_orders JOIN wh_dim_product USING (product_sk)
GROUP BY category_name
