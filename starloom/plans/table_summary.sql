-- The ten tables that a full load builds from the extract.
WITH wh_fact_orders AS (
         SELECT * EXCLUDE (customer_id, product_id, delay_days) FROM {{fact_orders}}
     ),
     wh_dim_date AS {{dim_date}},
     wh_dim_geography AS {{dim_geography}},
     wh_dim_shipping AS {{dim_shipping}},
     wh_dim_customer AS {{dim_customer}},
     wh_dim_product AS {{dim_product}},
     sizes AS (
         SELECT replace(table_name, 'wh_', '') AS table_name, row_count
         FROM (FROM {{check_row_counts}} UNION ALL SELECT mart, row_count FROM {{mart_census}})
     ),
     totals(table_name, revenue, profit) AS (
         SELECT 'fact_orders', {{money_sum; sales}}, {{money_sum; profit}} FROM wh_fact_orders
         UNION ALL
         SELECT 'mart_product_profitability',
                {{money_sum; total_revenue}}, {{money_sum; total_profit}}
         FROM {{mart_product_profitability}}
         UNION ALL
         SELECT 'mart_monthly_revenue', {{money_sum; total_revenue}}, {{money_sum; total_profit}}
         FROM {{mart_monthly_revenue}}
     )
SELECT CASE left(table_name, 4) WHEN 'stg_' THEN 'staging' WHEN 'mart' THEN 'marts'
                                ELSE 'warehouse' END AS layer,
       *
FROM sizes LEFT JOIN totals USING (table_name)
