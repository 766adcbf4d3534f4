SELECT * EXCLUDE (is_clean),
       concat_ws(',',
           if(total_amount IS NULL, 'null_amount', NULL),
           if(total_amount < 0, 'negative_amount', NULL),
           if(passenger_count IS NULL, 'null_passengers', NULL),
           if(pickup_datetime IS NULL OR dropoff_datetime IS NULL, 'null_time', NULL),
           if(pickup_datetime = dropoff_datetime, 'zero_duration', NULL),
           if(pickup_datetime > dropoff_datetime, 'reversed_times', NULL)) AS reasons
FROM judged WHERE NOT is_clean
