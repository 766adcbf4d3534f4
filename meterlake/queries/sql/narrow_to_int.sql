SELECT passenger_count, trunc(passenger_count)::INT AS whole FROM audit
