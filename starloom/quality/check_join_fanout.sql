WITH matched AS (
    SELECT order_item_id,
           (SELECT count(*) FROM wh_dim_customer d WHERE d.customer_id = l.customer_id)
               AS customer_matches,
           (SELECT count(*) FROM wh_dim_product d WHERE d.product_id = l.product_card_id)
               AS product_matches,
           (SELECT count(*) FROM wh_dim_geography d
            WHERE d.order_city = l.order_city AND d.order_country = l.order_country
              AND d.order_region = l.order_region) AS geography_matches,
           (SELECT count(*) FROM wh_dim_shipping d
            WHERE d.shipping_mode = l.shipping_mode AND d.delivery_status = l.delivery_status
              AND d.days_for_shipment_scheduled = l.days_for_shipment_scheduled
              AND d.days_for_shipping_real = l.days_for_shipping_real) AS shipping_matches
    FROM {{staged_lines}} l
)
SELECT order_item_id,
       customer_matches * product_matches * greatest(geography_matches, 1)
           * greatest(shipping_matches, 1) AS match_count,
       * EXCLUDE (order_item_id)
FROM matched
WHERE match_count > 1
