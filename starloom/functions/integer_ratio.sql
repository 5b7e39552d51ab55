-- The integer $1 over the integer $2, rounded to $3 places with halves away from zero.
TRY_CAST(
    CAST(sign($1) * sign($2)
         * ((2 * abs($1) * CAST(1e$3 AS HUGEINT) + abs($2)) // nullif(2 * abs($2), 0))
         AS DECIMAL(30, 0)) * CAST('1e-$3' AS DECIMAL(5, 4))
    AS DECIMAL(18, $3))
