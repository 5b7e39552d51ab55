WITH verdicts AS (
    SELECT order_item_id, order_id,
           quantity < 1 AS quantity_positive,
           discount_rate < 0 OR discount_rate > 1 AS discount_rate_range,
           abs(CAST(unit_price AS DECIMAL(24, 2)) * quantity - discount_amount - line_total) > 0.01
               AS line_total_adds_up,
           sales != 0 AND CAST(profit * sign(sales) AS DECIMAL(24, 2))
               NOT BETWEEN (profit_ratio - 0.01) * CAST(abs(sales) AS DECIMAL(24, 2))
                       AND (profit_ratio + 0.01) * CAST(abs(sales) AS DECIMAL(24, 2))
               AS profit_ratio_matches,
           late_delivery_risk NOT BETWEEN 0 AND 1 AS late_flag_range,
           late_delivery_risk = 1 AND delay_days < 1 AS late_flag_has_delay
    FROM wh_fact_orders LEFT JOIN wh_dim_shipping USING (shipping_id)
)
SELECT order_item_id, rule_name, order_id
FROM verdicts UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (order_item_id, order_id))))
WHERE broken
