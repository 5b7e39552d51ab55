WITH sent AS (SELECT * EXCLUDE (customer_sk) FROM {{dim_customer}})
SELECT customer_sk, customer_sk AS stored_sk, * EXCLUDE (customer_sk), 'unchanged' AS action
FROM wh_dim_customer ANTI JOIN sent USING (customer_id)
UNION ALL
SELECT customer_sk, customer_sk, sent.*,
       if([o.customer_name, o.segment, o.city, o.state, o.country, o.zipcode] IS DISTINCT FROM
          [sent.customer_name, sent.segment, sent.city, sent.state, sent.country, sent.zipcode],
          'updated', 'unchanged')
FROM wh_dim_customer o JOIN sent USING (customer_id)
UNION ALL
SELECT (SELECT coalesce(max(customer_sk), 0) FROM wh_dim_customer)
           + row_number() OVER (ORDER BY customer_id),
       NULL, *, 'inserted'
FROM sent ANTI JOIN wh_dim_customer USING (customer_id)
