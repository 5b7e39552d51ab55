-- Every delivered row, marked if no earlier row has its item id.
SELECT *, order_item_id IS NULL
          OR source_row = min(source_row) OVER (PARTITION BY order_item_id) AS is_first
FROM order_extract
