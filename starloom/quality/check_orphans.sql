SELECT order_item_id, order_id, customer_sk IS NULL AS lacks_customer,
       product_sk IS NULL AS lacks_product, sales
FROM wh_fact_orders
WHERE lacks_customer OR lacks_product
