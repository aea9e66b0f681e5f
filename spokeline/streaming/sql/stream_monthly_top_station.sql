SELECT * FROM {{reports/most_popular_starting_station_per_month}}
