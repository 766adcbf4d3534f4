WITH failures AS (
    SELECT source,
           list_filter([if(total_amount >= 0, NULL, 1),
                        if(passenger_count IS NOT NULL, NULL, 2),
                        if(pickup_datetime < dropoff_datetime, NULL, 3)],
                       lambda n: n IS NOT NULL) AS failed
    FROM audit
)
SELECT source, rule_no, rule_name,
       count(*) FILTER (list_contains(failed, rule_no)) AS rows_failing,
       count(*) FILTER (failed = [rule_no]) AS rows_failing_alone,
       count(*) FILTER (failed[1] = rule_no) AS rows_dropped,
       count(*) FILTER (failed = [] OR failed[1] > rule_no) AS rows_left
FROM (SELECT source, unnest([1, 2, 3]) AS rule_no,
             unnest(['amount', 'passengers', 'duration']) AS rule_name
      FROM (VALUES ('yellow'), ('green')) feeds (source))
LEFT JOIN failures USING (source)
GROUP BY ALL
