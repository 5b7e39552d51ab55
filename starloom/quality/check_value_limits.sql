WITH lines AS (
    SELECT *, customer_fname || ' ' || customer_lname AS customer_name FROM {{staged_lines}}
)
SELECT source_row, column_name, order_item_id, 'too_long' AS problem
FROM lines UNPIVOT (value FOR column_name IN (
    product_name, customer_name, customer_segment, customer_city, customer_state, customer_country,
    category_name, department_name, order_status, type))
WHERE length(value) > CASE WHEN column_name IN ('product_name', 'customer_name') THEN 200
                           WHEN column_name IN ('order_status', 'type') THEN 50
                           ELSE 100 END
UNION ALL
SELECT source_row, column_name, order_item_id, 'too_large'
FROM lines UNPIVOT (value FOR column_name IN (
    order_item_discount_rate, order_item_profit_ratio, product_price, order_item_product_price,
    order_item_discount, order_item_total, sales, benefit_per_order, order_profit_per_order))
WHERE CASE WHEN column_name IN ('order_item_discount_rate', 'order_item_profit_ratio')
           THEN {{as_written; value; 6, 4}} IS NULL
           WHEN column_name IN ('product_price', 'order_item_product_price', 'order_item_discount')
           THEN {{as_written; value; 10, 2}} IS NULL
           ELSE {{as_written; value; 12, 2}} IS NULL END
