SELECT source, vendor_id, count(*) AS trips, count(*) FILTER (n IS NULL) AS unreported,
       count(*) FILTER (n <= 0) AS zero_or_less, count(*) FILTER (n = 1) AS one,
       count(*) FILTER (n = 2) AS two, count(*) FILTER (n BETWEEN 3 AND 8) AS three_to_eight,
       count(*) FILTER (n > 8) AS over_eight
FROM (SELECT *, trunc(passenger_count) AS n FROM audit) GROUP BY ALL
