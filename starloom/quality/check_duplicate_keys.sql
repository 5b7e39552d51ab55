WITH members AS (
    SELECT 'wh_dim_customer' AS table_name, [CAST(customer_id AS VARCHAR)] AS parts,
           customer_sk AS id
    FROM wh_dim_customer
    UNION ALL
    SELECT 'wh_dim_product', [CAST(product_id AS VARCHAR)], product_sk FROM wh_dim_product
    UNION ALL
    SELECT 'wh_dim_geography', [order_city, order_country, order_region], geography_id
    FROM wh_dim_geography
    UNION ALL
    SELECT 'wh_dim_shipping',
           [shipping_mode, delivery_status, CAST(days_for_shipment_scheduled AS VARCHAR),
            CAST(days_for_shipping_real AS VARCHAR)],
           shipping_id
    FROM wh_dim_shipping
)
SELECT table_name, array_to_string([coalesce(part, '') FOR part IN parts], '|') AS lookup_key,
       count(*) AS occurrences, min(id) AS first_id, max(id) AS last_id
FROM members
GROUP BY table_name, parts
HAVING count(*) > 1
