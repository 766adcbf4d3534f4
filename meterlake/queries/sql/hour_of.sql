SELECT pickup_datetime, hour(pickup_datetime)::INT AS hour FROM audit
