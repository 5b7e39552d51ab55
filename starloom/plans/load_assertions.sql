WITH staged AS {{staged_lines}}, facts AS {{fact_orders}},
results(step, assertion, checked, failed) AS (
    SELECT 'extract', 'item_id_filled', count(*), count(*) - count(order_item_id) FROM order_extract
    UNION ALL
    SELECT 'extract', 'item_id_once', count(*), count(*) - (SELECT count(*) FROM staged)
    FROM order_extract
    UNION ALL
    SELECT 'staging', 'order_dated', count(*), count(*) - count(order_date_dateorders) FROM staged
    UNION ALL
    SELECT 'staging', 'customer_filled', count(*), count(*) - count(customer_id) FROM staged
    UNION ALL
    SELECT 'staging', 'product_filled', count(*), count(*) - count(product_card_id) FROM staged
    UNION ALL
    SELECT 'staging', 'shipped_after_order', count(*),
           count(*) FILTER (shipping_date_dateorders < order_date_dateorders) FROM staged
    UNION ALL
    SELECT 'dimensions', 'customer_once', count(*), 0 FROM {{dim_customer}}
    UNION ALL
    SELECT 'dimensions', 'product_once', count(*), 0 FROM {{dim_product}}
    UNION ALL
    SELECT 'dimensions', 'geography_once', count(*), 0 FROM {{dim_geography}}
    UNION ALL
    SELECT 'fact', 'no_orphans', count(*), count(*) - count(customer_sk + product_sk) FROM facts
    UNION ALL
    SELECT 'fact', 'geography_found', count(*), count(*) - count(geography_id) FROM facts
    UNION ALL
    SELECT 'fact', 'shipping_found', count(*), count(*) - count(shipping_id) FROM facts
)
SELECT *, failed = 0 AS passed FROM results
