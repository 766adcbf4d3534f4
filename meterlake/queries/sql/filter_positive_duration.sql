SELECT * FROM audit WHERE pickup_datetime < dropoff_datetime
