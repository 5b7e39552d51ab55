WITH customers AS (SELECT *, coalesce(valid_to, 'infinity') AS until FROM {{dim_customer_history}}),
     products AS (SELECT *, coalesce(valid_to, 'infinity') AS until FROM {{dim_product_history}}),
     lines AS (
         SELECT order_item_id, customer_id, product_card_id AS product_id,
                order_date_dateorders AS ordered, shipping_date_dateorders AS shipped
         FROM {{staged_lines}}
         WHERE order_item_id IS NOT NULL
     )
SELECT order_item_id,
       co.version AS customer_version, co.segment AS segment_at_order,
       cs.segment AS segment_at_shipping,
       po.version AS product_version, po.product_price AS price_at_order,
       ps.product_price AS price_at_shipping
FROM lines l
LEFT JOIN customers co
    ON co.customer_id = l.customer_id AND co.valid_from <= ordered AND ordered < co.until
LEFT JOIN customers cs
    ON cs.customer_id = l.customer_id AND cs.valid_from <= shipped AND shipped < cs.until
LEFT JOIN products po
    ON po.product_id = l.product_id AND po.valid_from <= ordered AND ordered < po.until
LEFT JOIN products ps
    ON ps.product_id = l.product_id AND ps.valid_from <= shipped AND shipped < ps.until
