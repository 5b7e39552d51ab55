WITH latest AS (
    SELECT DISTINCT ON (customer_id) *
    FROM {{staged_lines}}
    WHERE customer_id IS NOT NULL
    ORDER BY order_date_dateorders DESC NULLS FIRST, order_item_id DESC NULLS LAST
)
SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk,
       customer_id,
       customer_fname || ' ' || customer_lname AS customer_name,
       customer_segment AS segment, customer_city AS city, customer_state AS state,
       customer_country AS country,
       regexp_replace(CAST({{as_written; customer_zipcode; 38, 10}} AS VARCHAR), '\.?0*$', '')
           AS zipcode
FROM latest
