SELECT *, 'green' AS source FROM green_trips
