WITH keyed AS (
    UNPIVOT wh_fact_orders ON customer_sk, geography_id, shipping_id
    INTO NAME key_column VALUE key_value
), worst AS (
    SELECT key_column, key_value,
           CAST(row_number() OVER (PARTITION BY key_column
                                   ORDER BY coalesce(sum(profit), 0), key_value) AS INT) AS place
    FROM keyed
    GROUP BY key_column, key_value
    QUALIFY place <= 10
)
SELECT worst.*, order_item_id, order_id, product_sk, date_id, sales, profit, order_status
FROM worst JOIN keyed USING (key_column, key_value)
