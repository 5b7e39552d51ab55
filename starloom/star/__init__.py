"""Star schema: the order-line fact table, its five dimensions, and SCD Type 2 history tables."""
