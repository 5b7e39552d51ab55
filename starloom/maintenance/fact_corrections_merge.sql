SELECT order_item_id, customer_sk, product_sk, date_id, quantity, sales, profit, order_status,
       action
FROM {{merged_facts}}
