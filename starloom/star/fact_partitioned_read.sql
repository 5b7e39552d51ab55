WITH dated AS (FROM wh_fact_orders JOIN wh_dim_date USING (date_id))
SELECT year, date_id, product_sk, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS units, {{money_sum; sales}} AS revenue
FROM dated
WHERE year = (SELECT max(year) FROM dated)
GROUP BY ALL
