-- The facts that have a calendar day and a place, with the attributes of both.
FROM wh_fact_orders JOIN wh_dim_date USING (date_id) JOIN wh_dim_geography USING (geography_id)
