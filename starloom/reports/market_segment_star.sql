SELECT market, year, segment AS customer_segment,
       {{money_sum; sales}} AS revenue, {{mean_percent; late_delivery_risk}} AS late_rate_pct
FROM {{dated_market_facts}} JOIN wh_dim_customer USING (customer_sk)
GROUP BY ALL
