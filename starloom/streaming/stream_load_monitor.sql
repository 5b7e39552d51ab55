SELECT CAST(received_at AS DATE) AS received_day,
       count(*) AS row_count,
       count(*) FILTER (list_count([order_item_id, customer_id, product_card_id]) < 3)
           AS keyless_rows,
       count(*) - count(order_date_dateorders) AS undated_rows,
       count(*) FILTER (NOT is_first) AS resent_rows,
       keyless_rows > 0.02 * row_count OR undated_rows > 0.02 * row_count AS alert
FROM {{first_deliveries}}
GROUP BY received_day
