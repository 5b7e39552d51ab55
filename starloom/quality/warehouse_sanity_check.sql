SELECT 'row_count' AS check_name, table_name, row_count AS found, CAST(NULL AS BOOLEAN) AS passed
FROM {{check_row_counts}}
UNION ALL
SELECT 'orphans', 'wh_fact_orders', count(*), count(*) = 0 FROM {{check_orphans}}
UNION ALL
SELECT 'duplicate_keys', table_name, count(occurrences), count(occurrences) = 0
FROM unnest(['wh_dim_customer', 'wh_dim_product', 'wh_dim_geography']) checked(table_name)
LEFT JOIN {{check_duplicate_keys}} USING (table_name)
GROUP BY table_name
