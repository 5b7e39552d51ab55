SELECT order_id, min(date_id) AS date_id, min(customer_sk) AS customer_sk,
       count(*) AS line_count, count(DISTINCT product_sk) AS product_count,
       CAST(sum(quantity) AS BIGINT) AS units,
       {{money_sum; sales}} AS revenue,
       {{money_sum; discount_amount}} AS discount,
       {{money_sum; profit}} AS profit,
       count(*) FILTER (late_delivery_risk = 1) > 0 AS any_late,
       greatest(count(DISTINCT customer_sk), count(DISTINCT date_id), count(DISTINCT order_status),
                count(DISTINCT payment_type)) <= 1 AS consistent
FROM wh_fact_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
