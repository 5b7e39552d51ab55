-- The whole fact table after the extract is merged into it, with each fact's action.
WITH sent AS (
    SELECT order_item_id, order_id, customer_sk, product_sk, date_id, geography_id, shipping_id,
           quantity, unit_price, discount_amount, discount_rate, line_total, sales, benefit, profit,
           profit_ratio, late_delivery_risk, order_status, payment_type
    FROM {{keyed_deliveries}}
    WHERE is_staged AND order_item_id IS NOT NULL AND NOT is_unfit
), corrected AS (
    SELECT order_item_id, o.order_id, o.customer_sk, o.product_sk, o.date_id, o.geography_id,
           o.shipping_id,
           sent.* EXCLUDE (order_item_id, order_id, customer_sk, product_sk, date_id, geography_id,
                           shipping_id)
    FROM wh_fact_orders o JOIN sent USING (order_item_id)
), updated AS (FROM corrected EXCEPT FROM wh_fact_orders)
SELECT *, 'unchanged' AS action FROM wh_fact_orders ANTI JOIN updated USING (order_item_id)
UNION ALL
SELECT *, 'updated' FROM updated
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN wh_fact_orders USING (order_item_id)
WHERE customer_sk IS NOT NULL AND product_sk IS NOT NULL
