WITH facts AS (
    SELECT *,
           geography_id IN (SELECT geography_id FROM wh_dim_geography) AS has_place,
           shipping_id IN (SELECT shipping_id FROM wh_dim_shipping) AS has_shipping,
           product_sk IN (SELECT product_sk FROM wh_dim_product) AS has_product,
           date_id IN (SELECT date_id FROM wh_dim_date) AS has_date
    FROM wh_fact_orders
), needs(mart, lacks_key, is_found, sales, profit) AS (
    SELECT 'mart_delivery_performance', geography_id IS NULL OR shipping_id IS NULL,
           has_place AND has_shipping, sales, profit FROM facts
    UNION ALL
    SELECT 'mart_product_profitability', product_sk IS NULL, has_product, sales, profit FROM facts
    UNION ALL
    SELECT 'mart_monthly_revenue', date_id IS NULL OR geography_id IS NULL,
           has_date AND has_place, sales, profit FROM facts
), outcomes AS (
    SELECT *, if(lacks_key, 'null_key', if(is_found, 'included', 'dangling_key')) AS outcome
    FROM needs
), cases AS (
    SELECT mart, unnest(['included', 'null_key', 'dangling_key']) AS outcome FROM {{mart_census}}
)
SELECT mart, outcome, count(lacks_key) AS line_count,
       {{money_sum; coalesce(sales, 0)}} AS revenue, {{money_sum; coalesce(profit, 0)}} AS profit
FROM cases LEFT JOIN outcomes USING (mart, outcome)
GROUP BY ALL
