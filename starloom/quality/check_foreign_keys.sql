WITH dangling(key_column, key_value, order_item_id, sales) AS (
    SELECT 'customer_sk', customer_sk, order_item_id, sales
    FROM wh_fact_orders ANTI JOIN wh_dim_customer USING (customer_sk)
    UNION ALL
    SELECT 'product_sk', product_sk, order_item_id, sales
    FROM wh_fact_orders ANTI JOIN wh_dim_product USING (product_sk)
    UNION ALL
    SELECT 'date_id', date_id, order_item_id, sales
    FROM wh_fact_orders ANTI JOIN wh_dim_date USING (date_id)
    UNION ALL
    SELECT 'geography_id', geography_id, order_item_id, sales
    FROM wh_fact_orders ANTI JOIN wh_dim_geography USING (geography_id)
    UNION ALL
    SELECT 'shipping_id', shipping_id, order_item_id, sales
    FROM wh_fact_orders ANTI JOIN wh_dim_shipping USING (shipping_id)
)
SELECT key_column, key_value, count(*) AS fact_count, min(order_item_id) AS first_item_id,
       {{money_sum; sales}} AS revenue
FROM dangling
WHERE key_value IS NOT NULL
GROUP BY ALL
