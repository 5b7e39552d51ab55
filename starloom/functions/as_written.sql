-- A double $1 rounded as it is written to DECIMAL($2); null if it is not finite or does not fit.
TRY_CAST(CAST($1 AS VARCHAR) AS DECIMAL($2))
