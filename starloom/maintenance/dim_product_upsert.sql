WITH sent AS (SELECT * EXCLUDE (product_sk) FROM {{dim_product}})
SELECT product_sk, product_sk AS stored_sk, * EXCLUDE (product_sk),
       product_price AS stored_price, 'unchanged' AS action
FROM wh_dim_product ANTI JOIN sent USING (product_id)
UNION ALL
SELECT product_sk, product_sk, sent.*, o.product_price,
       if(o.product_price IS DISTINCT FROM sent.product_price
          OR [o.product_name, o.category_name, o.department_name] IS DISTINCT FROM
             [sent.product_name, sent.category_name, sent.department_name],
          'updated', 'unchanged')
FROM wh_dim_product o JOIN sent USING (product_id)
UNION ALL
SELECT (SELECT coalesce(max(product_sk), 0) FROM wh_dim_product)
           + row_number() OVER (ORDER BY product_id),
       NULL, *, NULL, 'inserted'
FROM sent ANTI JOIN wh_dim_product USING (product_id)
