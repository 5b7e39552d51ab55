SELECT replace(table_name, 'wh_', '') AS table_name, row_count AS rows_before,
       false AS present_after
FROM (FROM {{check_row_counts}} UNION ALL SELECT mart, row_count FROM {{mart_census}})
UNION ALL
SELECT 'load_watermarks', count(*), true FROM load_watermarks
