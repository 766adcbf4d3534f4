SELECT source, weekday::INT AS weekday, hour(pickup_datetime)::INT AS hour, count(*) AS trips,
       count(*) / any_value(dates) AS trips_per_day,
       avg(passenger_count) AS avg_passenger_count, avg(total_amount) AS avg_amount
FROM silver
JOIN (SELECT *, isodow(trip_date) AS weekday,
             count(*) OVER (PARTITION BY isodow(trip_date)) AS dates
      FROM period_dates) ON trip_date = pickup_datetime::DATE
GROUP BY ALL
