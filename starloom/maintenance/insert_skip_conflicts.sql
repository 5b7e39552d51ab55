SELECT order_item_id, order_id, quantity, sales, order_status, false AS inserted FROM wh_fact_orders
UNION ALL (
    SELECT DISTINCT ON (order_item_id) order_item_id, order_id, quantity, sales, order_status, true
    FROM {{typed_deliveries}} ANTI JOIN wh_fact_orders USING (order_item_id)
    WHERE order_item_id IS NOT NULL
    ORDER BY source_row
)
