SELECT source_row, order_item_id, order_id, written_sales AS sales, reason
FROM {{typed_deliveries}}
WHERE is_staged AND reason IS NOT NULL
