WITH corrected AS (
    SELECT year, month, trim(month_name, ' ') AS month_name, quarter, old.market,
           if(is_staged, sent.order_id, old.order_id) AS new_order,
           if(is_staged, sent.sales, old.sales) AS new_sales,
           if(is_staged, sent.profit, old.profit) AS new_profit,
           new_order IS DISTINCT FROM old.order_id OR new_sales IS DISTINCT FROM old.sales
               OR new_profit IS DISTINCT FROM old.profit AS changed
    FROM {{dated_market_facts}} old
    LEFT JOIN (FROM {{typed_deliveries}} WHERE is_staged) sent USING (order_item_id)
)
SELECT year, month, month_name, quarter, market,
       count(DISTINCT new_order) AS total_orders, count(*) AS total_line_items,
       {{money_sum; new_sales}} AS total_revenue, {{money_sum; new_profit}} AS total_profit,
       bool_or(bool_or(changed)) OVER (PARTITION BY year, month) AS rewritten
FROM corrected
GROUP BY year, month, month_name, quarter, market
