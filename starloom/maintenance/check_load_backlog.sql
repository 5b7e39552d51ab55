WITH marks AS (
    SELECT target_table, max(high_water) FILTER (run_status = 'succeeded') AS high_water,
           count(*) FILTER (run_status != 'succeeded') AS unfinished_runs
    FROM load_watermarks
    GROUP BY target_table
)
SELECT *,
       (SELECT count(*) FROM order_extract WHERE high_water IS NULL OR received_at > high_water)
           AS pending_rows
FROM marks
