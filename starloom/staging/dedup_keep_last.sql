SELECT kept.order_item_id, kept.source_row, kept.order_id, kept.order_date_dateorders,
       kept.order_status, kept.order_item_quantity, kept.sales,
       count(*) AS times_sent,
       bool_or(sent.order_date_dateorders IS DISTINCT FROM kept.order_date_dateorders
               OR sent.order_status IS DISTINCT FROM kept.order_status
               OR sent.order_item_quantity IS DISTINCT FROM kept.order_item_quantity
               OR sent.sales IS DISTINCT FROM kept.sales) AS changed
FROM {{staged_lines}} kept
JOIN order_extract sent ON sent.order_item_id IS NOT DISTINCT FROM kept.order_item_id
GROUP BY ALL
