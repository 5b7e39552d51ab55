WITH totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
           {{money_sum; coalesce(sales, 0)}} AS revenue,
           {{money_sum; coalesce(profit, 0)}} AS profit
    FROM wh_fact_orders JOIN wh_dim_customer USING (customer_sk)
    GROUP BY customer_id
), first_rows AS (
    SELECT DISTINCT ON (customer_id) customer_id, segment FROM wh_dim_customer ORDER BY customer_sk
)
SELECT *, row_number() OVER ranking AS place,
       CAST(sum(profit) OVER ranking AS DECIMAL(22, 2)) AS running_profit
FROM first_rows JOIN totals USING (customer_id)
WINDOW ranking AS (ORDER BY profit DESC, customer_id)
