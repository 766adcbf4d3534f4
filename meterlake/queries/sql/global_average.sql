SELECT avg(total_trips) AS average FROM gold
