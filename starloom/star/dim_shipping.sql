WITH outcomes AS (
    SELECT shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real
    FROM {{staged_lines}}
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY shipping_mode NULLS FIRST, delivery_status NULLS FIRST,
                                   days_for_shipment_scheduled NULLS FIRST,
                                   days_for_shipping_real NULLS FIRST) AS shipping_id,
       *,
       TRY_CAST(CAST(days_for_shipping_real AS BIGINT) - days_for_shipment_scheduled AS INTEGER)
           AS delay_days
FROM outcomes
