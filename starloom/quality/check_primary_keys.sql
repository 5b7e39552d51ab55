WITH keys(table_name, column_name, held) AS (
    SELECT 'order_extract', 'order_item_id', list(order_item_id) FROM order_extract
    UNION ALL SELECT 'wh_fact_orders', 'order_item_id', list(order_item_id) FROM wh_fact_orders
    UNION ALL SELECT 'wh_dim_customer', 'customer_sk', list(customer_sk) FROM wh_dim_customer
    UNION ALL SELECT 'wh_dim_customer', 'customer_id', list(customer_id) FROM wh_dim_customer
    UNION ALL SELECT 'wh_dim_product', 'product_sk', list(product_sk) FROM wh_dim_product
    UNION ALL SELECT 'wh_dim_product', 'product_id', list(product_id) FROM wh_dim_product
    UNION ALL SELECT 'wh_dim_geography', 'geography_id', list(geography_id) FROM wh_dim_geography
    UNION ALL SELECT 'wh_dim_shipping', 'shipping_id', list(shipping_id) FROM wh_dim_shipping
    UNION ALL SELECT 'wh_dim_date', 'date_id', list(date_id) FROM wh_dim_date
), figures AS (
    SELECT table_name, column_name,
           (SELECT count(*) FROM unnest(held)) AS row_count,
           (SELECT count(*) - count(value) FROM unnest(held) v(value)) AS null_keys,
           (SELECT count(*) FROM (SELECT 1 FROM unnest(held) v(value)
                                  GROUP BY value HAVING count(value) > 1)) AS repeated_keys,
           (SELECT count(value) - count(DISTINCT value) FROM unnest(held) v(value)) AS surplus_rows
    FROM keys
)
SELECT *, null_keys + repeated_keys = 0 AS passed FROM figures
