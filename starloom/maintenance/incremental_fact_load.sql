WITH latest AS (
    SELECT DISTINCT ON (order_item_id) *
    FROM {{typed_deliveries}}
    WHERE received_at > (SELECT coalesce(max(high_water), '-infinity') FROM load_watermarks
                         WHERE target_table = 'fact_orders' AND run_status = 'succeeded')
    ORDER BY source_row DESC
)
SELECT order_item_id, order_id, customer_id, product_id, sales, false AS is_new
FROM wh_fact_orders
LEFT JOIN wh_dim_customer USING (customer_sk)
LEFT JOIN wh_dim_product USING (product_sk)
UNION ALL
SELECT order_item_id, order_id, customer_id, product_card_id, sales, true
FROM latest ANTI JOIN wh_fact_orders USING (order_item_id)
WHERE reason IS NULL
