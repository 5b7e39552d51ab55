-- Without customer_sk, which depends on the order of arrival.
SELECT DISTINCT ON (customer_id)
       customer_id, source_row, order_date_dateorders AS as_of,
       customer_fname || ' ' || customer_lname AS customer_name,
       customer_segment AS segment, customer_city AS city, customer_state AS state,
       customer_country AS country
FROM order_extract
WHERE customer_id IS NOT NULL
ORDER BY order_date_dateorders DESC NULLS FIRST, source_row DESC
