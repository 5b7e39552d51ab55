WITH latest AS (
    SELECT DISTINCT ON (product_card_id) *
    FROM {{staged_lines}}
    WHERE product_card_id IS NOT NULL
    ORDER BY order_date_dateorders DESC NULLS FIRST, order_item_id DESC NULLS LAST
)
SELECT row_number() OVER (ORDER BY product_card_id) AS product_sk,
       product_card_id AS product_id, product_name, category_name, department_name,
       {{as_written; product_price; 10, 2}} AS product_price
FROM latest
