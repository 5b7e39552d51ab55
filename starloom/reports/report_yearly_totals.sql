SELECT year, count(*) AS orders,
       CAST(sum(sales) AS DECIMAL(22, 0)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22, 0)) AS total_profit
FROM wh_fact_orders JOIN wh_dim_date USING (date_id)
GROUP BY year
