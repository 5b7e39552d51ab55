-- Every delivered row with its fact columns, and the reason why it cannot be a fact, if any.
WITH typed AS (
    SELECT * EXCLUDE (sales),
           source_row IN (SELECT source_row FROM {{staged_lines}}) AS is_staged,
           CAST(strftime(order_date_dateorders, '%Y%m%d') AS BIGINT) AS date_id,
           sales AS written_sales,
           order_item_quantity AS quantity,
           {{as_written; order_item_product_price; 10, 2}} AS unit_price,
           {{as_written; order_item_discount; 10, 2}} AS discount_amount,
           {{as_written; order_item_discount_rate; 6, 4}} AS discount_rate,
           {{as_written; order_item_total; 12, 2}} AS line_total,
           {{as_written; sales; 12, 2}} AS sales,
           {{as_written; benefit_per_order; 12, 2}} AS benefit,
           {{as_written; order_profit_per_order; 12, 2}} AS profit,
           {{as_written; order_item_profit_ratio; 6, 4}} AS profit_ratio,
           type AS payment_type
    FROM order_extract
)
SELECT *,
       list_count([order_item_product_price, order_item_discount, order_item_discount_rate,
                   order_item_total, written_sales, benefit_per_order, order_profit_per_order,
                   order_item_profit_ratio])
       > list_count([unit_price, discount_amount, discount_rate, line_total, sales, benefit, profit,
                     profit_ratio]) AS is_unfit,
       CASE WHEN order_item_id IS NULL THEN 'no_item_id'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN product_card_id IS NULL THEN 'no_product'
            WHEN is_unfit THEN 'unfit_number'
       END AS reason
FROM typed
