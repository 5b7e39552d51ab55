WITH lines AS (
    SELECT product_card_id AS product_id, order_date_dateorders AS ordered, order_item_id,
           coalesce(order_item_quantity, 0) AS units, {{as_written; product_price; 10, 2}} AS price
    FROM {{staged_lines}}
    WHERE product_id IS NOT NULL AND ordered IS NOT NULL
), observed AS (
    SELECT DISTINCT ON (product_id, ordered) *
    FROM lines
    WHERE price IS NOT NULL
    ORDER BY order_item_id DESC NULLS LAST
), changes AS (
    SELECT product_id, ordered AS changed_at,
           lag(price) OVER (PARTITION BY product_id ORDER BY ordered) AS old_price,
           price AS new_price
    FROM observed
    QUALIFY old_price != new_price
)
SELECT product_id, changed_at, old_price, new_price,
       count(*) FILTER (ordered < changed_at) AS lines_before,
       count(*) FILTER (ordered >= changed_at) AS lines_after,
       CAST(sum(if(ordered < changed_at, units, 0)) AS BIGINT) AS units_before,
       CAST(sum(if(ordered >= changed_at, units, 0)) AS BIGINT) AS units_after
FROM changes JOIN lines USING (product_id)
WHERE ordered >= changed_at - INTERVAL 28 DAY AND ordered < changed_at + INTERVAL 28 DAY
GROUP BY ALL
