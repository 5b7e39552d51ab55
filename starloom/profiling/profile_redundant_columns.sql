WITH pairs(column_name, copy_of, row_count, different, disagreeing) AS (
    SELECT 'order_customer_id', 'customer_id', count(*),
           count(*) FILTER (order_customer_id != customer_id),
           count(*) FILTER (order_customer_id IS DISTINCT FROM customer_id)
    FROM order_extract
    UNION ALL
    SELECT 'sales_per_customer', 'order_item_total', count(*),
           count(*) FILTER (sales_per_customer != order_item_total),
           count(*) FILTER (sales_per_customer IS DISTINCT FROM order_item_total)
    FROM order_extract
    UNION ALL
    SELECT 'benefit_per_order', 'order_profit_per_order', count(*),
           count(*) FILTER (benefit_per_order != order_profit_per_order),
           count(*) FILTER (benefit_per_order IS DISTINCT FROM order_profit_per_order)
    FROM order_extract
    UNION ALL
    SELECT 'order_item_product_price', 'product_price', count(*),
           count(*) FILTER (order_item_product_price != product_price),
           count(*) FILTER (order_item_product_price IS DISTINCT FROM product_price)
    FROM order_extract
)
SELECT column_name, copy_of, row_count, disagreeing - different AS one_null, different,
       disagreeing = 0 AS redundant
FROM pairs
