WITH period AS (
    SELECT generate_series(min(full_date), max(full_date), INTERVAL 1 DAY) FROM wh_dim_date
), uncovered AS (
    SELECT market, CAST(unnest((FROM period)) AS DATE) AS day
    FROM (SELECT DISTINCT market FROM wh_dim_geography WHERE market IS NOT NULL)
    EXCEPT
    SELECT market, full_date FROM {{dated_market_facts}}
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY market ORDER BY day) AS INTEGER) AS run
    FROM uncovered
)
SELECT market, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS day_count
FROM runs
GROUP BY market, run
