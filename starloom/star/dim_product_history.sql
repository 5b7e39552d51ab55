WITH observed AS (
    SELECT DISTINCT ON (product_card_id, order_date_dateorders)
           product_card_id AS product_id, {{as_written; product_price; 10, 2}} AS price,
           category_name, department_name, order_date_dateorders AS valid_from,
           [CAST(price AS VARCHAR), category_name, department_name] AS tracked
    FROM {{staged_lines}}
    WHERE product_card_id IS NOT NULL AND order_date_dateorders IS NOT NULL
    ORDER BY order_item_id DESC NULLS LAST
), starts AS (
    FROM observed
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, CAST(row_number() OVER timeline AS INTEGER) AS version,
       price AS product_price, category_name, department_name, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY product_id ORDER BY valid_from)
