WITH ordered AS (
    SELECT DISTINCT order_id, product_id
    FROM wh_fact_orders JOIN wh_dim_product USING (product_sk)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ordered)
SELECT a.product_id,
       CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)
            AS INTEGER) AS place,
       b.product_id AS companion_id, count(*) AS shared_orders,
       a.orders AS product_orders, b.orders AS companion_orders,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM ordered)
           / a.orders / b.orders AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
QUALIFY place <= 5
