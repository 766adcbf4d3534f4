SELECT pickup_datetime, pickup_datetime::DATE AS trip_date FROM audit
