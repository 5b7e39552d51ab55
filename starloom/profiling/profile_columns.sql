WITH cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_extract)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), figures AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text,
           (SELECT count(*) FROM order_extract) AS row_count, count(value) AS filled,
           count(*) FILTER (regexp_matches(value, '^[Hh][Tt][Tt][Pp][Ss]?://')) AS urls,
           CAST(max(length(value)) AS INTEGER) AS longest
    FROM (DESCRIBE order_extract) LEFT JOIN cells USING (column_name)
    GROUP BY column_name, column_type
)
SELECT column_name, row_count, row_count - filled AS null_count,
       {{ratio; 100 * null_count; row_count; 1}} AS null_pct,
       if(is_text, urls, NULL) AS url_count, if(is_text, longest, NULL) AS max_length,
       urls = filled AS useless
FROM figures
