-- Revenue and profit per month and market.
SELECT year, month, market,
       {{money_sum; sales}} AS total_revenue, {{money_sum; profit}} AS total_profit
FROM {{dated_market_facts}}
GROUP BY ALL
