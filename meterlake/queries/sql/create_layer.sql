SELECT 'yellow_trips' AS table_name, count(*) AS table_rows FROM yellow_trips
UNION ALL
SELECT 'green_trips', count(*) FROM green_trips
