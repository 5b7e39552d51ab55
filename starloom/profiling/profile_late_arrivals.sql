WITH lags AS (
    SELECT if(is_first, 'first', 'resent') AS kind,
           CAST(CAST(received_at AS DATE) - CAST(order_date_dateorders AS DATE) AS INTEGER)
               AS lag_days,
           count(*) AS row_count
    FROM {{first_deliveries}}
    GROUP BY ALL
), shares AS (
    SELECT *,
           (SELECT sum(row_count) FROM lags o WHERE o.kind = l.kind AND o.lag_days <= l.lag_days)
               AS arrived,
           (SELECT sum(row_count) FROM lags o WHERE o.kind = l.kind AND o.lag_days IS NOT NULL)
               AS dated
    FROM lags l
)
SELECT kind, lag_days, row_count, {{ratio; 100 * arrived; dated; 2}} AS arrived_pct FROM shares
