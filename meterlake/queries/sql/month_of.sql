SELECT dropoff_datetime, month(dropoff_datetime)::INT AS month FROM audit
