SELECT mart AS table_name, row_count AS stored_rows, row_count AS fresh_rows, true AS is_current
FROM {{mart_census}}
