SELECT * FROM audit WHERE passenger_count IS NOT NULL
