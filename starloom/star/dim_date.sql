WITH days AS (
    SELECT CAST(unnest(generate_series(CAST(min(order_date_dateorders) AS DATE),
                                       CAST(max(order_date_dateorders) AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS full_date
    FROM {{staged_lines}}
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_id,
       full_date,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(month(full_date) AS INTEGER) AS month,
       monthname(full_date) AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
       dayname(full_date) AS day_name
FROM days
