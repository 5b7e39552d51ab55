SELECT order_item_id, order_id, customer_sk, product_sk, date_id, geography_id, shipping_id,
       quantity, unit_price, discount_amount, discount_rate, line_total, sales, benefit, profit,
       profit_ratio, late_delivery_risk, order_status, payment_type,
       customer_id, product_id, delay_days
FROM {{typed_deliveries}}
JOIN {{dim_customer}} USING (customer_id)
JOIN {{dim_product}} ON product_id = product_card_id
LEFT JOIN {{dim_geography}} USING (order_city, order_country, order_region)
LEFT JOIN {{dim_shipping}}
    USING (shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real)
WHERE is_staged AND reason IS NULL
