SELECT DISTINCT ON (order_item_id)
       order_item_id, source_row, customer_sk, product_sk, date_id, geography_id, shipping_id, sales
FROM {{keyed_deliveries}} ANTI JOIN wh_fact_orders USING (order_item_id)
WHERE reason IS NULL AND customer_sk IS NOT NULL AND product_sk IS NOT NULL
ORDER BY source_row
