-- The last delivered row of every order item.
SELECT * FROM order_extract
WHERE source_row IN (SELECT max(source_row) FROM order_extract GROUP BY order_item_id)
