SELECT station_id,
    lag(activity_date) OVER (PARTITION BY station_id ORDER BY activity_date) + 1 AS idle_from,
    activity_date - 1 AS idle_to, (idle_to - idle_from + 1)::INT AS idle_days
FROM {{analytics/station_daily_balance}}
QUALIFY idle_days >= 7
