FROM (VALUES
    ('stg_orders', (SELECT count(*) FROM {{staged_lines}})),
    ('wh_dim_customer', (SELECT count(*) FROM wh_dim_customer)),
    ('wh_dim_product', (SELECT count(*) FROM wh_dim_product)),
    ('wh_dim_date', (SELECT count(*) FROM wh_dim_date)),
    ('wh_dim_geography', (SELECT count(*) FROM wh_dim_geography)),
    ('wh_dim_shipping', (SELECT count(*) FROM wh_dim_shipping)),
    ('wh_fact_orders', (SELECT count(*) FROM wh_fact_orders))
) sizes(table_name, row_count)
