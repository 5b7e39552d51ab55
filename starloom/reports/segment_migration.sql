WITH observed AS (
    SELECT DISTINCT ON (customer_id, order_date_dateorders)
           customer_id, order_date_dateorders AS seen, customer_segment AS to_segment
    FROM {{staged_lines}}
    WHERE customer_id IS NOT NULL AND seen IS NOT NULL AND to_segment IS NOT NULL
    ORDER BY order_item_id DESC NULLS LAST
), stays AS (
    SELECT *, lag(to_segment) OVER (PARTITION BY customer_id ORDER BY seen) AS from_segment
    FROM observed
    QUALIFY from_segment IS DISTINCT FROM to_segment
), moves AS (
    SELECT *,
           date_diff('day', lag(seen) OVER (PARTITION BY customer_id ORDER BY seen), seen) AS stay
    FROM stays
)
SELECT CAST(year(seen) AS INTEGER) AS year, from_segment, to_segment, count(*) AS moves,
       count(DISTINCT customer_id) AS customers, {{mean; stay; 1}} AS avg_stay_days
FROM moves
WHERE from_segment IS NOT NULL
GROUP BY ALL
