WITH earlier AS (
    FROM wh_fact_orders
    WHERE date_id IN (SELECT date_id FROM wh_dim_date QUALIFY year < max(year) OVER ())
), stages AS (
    SELECT *, unnest(['built', 'stale']) AS stage
    FROM (WITH wh_fact_orders AS (FROM earlier) FROM {{mart_census}})
    UNION ALL
    SELECT *, 'refreshed' FROM {{mart_census}}
)
SELECT mart, stage, row_count, CAST(coalesce(lines, 0) AS BIGINT) AS line_count FROM stages
