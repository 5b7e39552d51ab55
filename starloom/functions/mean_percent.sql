-- 100 times the exact mean of $1, rounded to one place.
{{ratio; 100 * sum($1); count($1); 1}}
