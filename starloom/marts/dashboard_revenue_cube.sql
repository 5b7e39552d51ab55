SELECT CAST(grouping(year, market, department_name, segment) AS INTEGER) AS totalled,
       year, market, department_name, segment,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       {{money_sum; sales}} AS revenue, {{money_sum; profit}} AS profit,
       CAST(sum(late_delivery_risk) AS BIGINT) AS late_lines
FROM wh_fact_orders
LEFT JOIN wh_dim_date USING (date_id)
LEFT JOIN wh_dim_geography USING (geography_id)
LEFT JOIN wh_dim_product USING (product_sk)
LEFT JOIN wh_dim_customer USING (customer_sk)
GROUP BY CUBE (year, market, department_name, segment)
HAVING count(*) > 0
