-- Every delivered row with the least stored key that matches it in each dimension.
SELECT * EXCLUDE (product_id)
FROM {{typed_deliveries}}
LEFT JOIN (SELECT customer_id, min(customer_sk) AS customer_sk FROM wh_dim_customer GROUP BY ALL)
    USING (customer_id)
LEFT JOIN (SELECT product_id, min(product_sk) AS product_sk FROM wh_dim_product GROUP BY ALL)
    ON product_id = product_card_id
NATURAL LEFT JOIN (
    SELECT order_city, order_country, order_region, min(geography_id) AS geography_id
    FROM wh_dim_geography GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT * EXCLUDE (shipping_id, delay_days), min(shipping_id) AS shipping_id
    FROM wh_dim_shipping GROUP BY ALL)
