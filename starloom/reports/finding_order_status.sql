SELECT order_status, count(*) AS line_count,
       {{ratio; 100 * count(*); sum(count(*)) OVER (); 1}} AS line_share_pct,
       {{mean; profit; 2}} AS avg_profit,
       {{ratio; sum(sum(profit)) OVER (); sum(count(profit)) OVER (); 2}} AS overall_avg_profit,
       avg_profit > overall_avg_profit AS above_average
FROM wh_fact_orders
GROUP BY order_status
