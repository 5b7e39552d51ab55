-- The mean of the finite doubles $1 as they are written; null if it does not fit a coordinate.
CASE WHEN abs(avg($1) FILTER (isfinite($1))) < 1e6 THEN TRY_CAST({{integer_ratio;
    sum(CAST(replace(CAST({{as_written; $1; 38, 18}} AS VARCHAR), '.', '') AS HUGEINT));
    count($1) FILTER (isfinite($1)) * CAST(1000000000000000000 AS HUGEINT);
    4}} AS DECIMAL(9, 4)) END
