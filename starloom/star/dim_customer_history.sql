WITH observed AS (
    SELECT DISTINCT ON (customer_id, order_date_dateorders)
           customer_id, customer_segment AS segment, customer_city AS city,
           customer_state AS state, customer_country AS country,
           order_date_dateorders AS valid_from
    FROM {{staged_lines}}
    WHERE customer_id IS NOT NULL AND order_date_dateorders IS NOT NULL
    ORDER BY order_item_id DESC NULLS LAST
), starts AS (
    FROM observed
    QUALIFY [segment, city, state, country] IS DISTINCT FROM
            lag([segment, city, state, country]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, CAST(row_number() OVER timeline AS INTEGER) AS version,
       segment, city, state, country, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
