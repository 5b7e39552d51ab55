WITH used AS (
    SELECT customer_id, sales, CAST(date_trunc('month', full_date) AS DATE) AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, order_month) AS age
    FROM wh_fact_orders JOIN wh_dim_customer USING (customer_sk) JOIN wh_dim_date USING (date_id)
    WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM used GROUP BY cohort_month
), grid AS (
    SELECT *, unnest(generate_series(
                  0, date_diff('month', cohort_month, (SELECT max(order_month) FROM used)))) AS age
    FROM cohorts
)
SELECT cohort_month, CAST(age AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       {{integer_ratio; 100 * active_customers; cohort_size; 1}} AS retention_pct,
       {{money_sum; coalesce(sales, 0)}} AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age) AS DECIMAL(22, 2))
           AS running_revenue
FROM grid LEFT JOIN used USING (cohort_month, age)
GROUP BY cohort_month, age, cohort_size
