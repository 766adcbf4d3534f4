SELECT * EXCLUDE (is_reload),
       count(*) FILTER (NOT is_reload) AS copies_before, count(*) FILTER (is_reload) AS copies_after
FROM (SELECT *, true AS is_reload FROM latest_reloads
      UNION ALL
      SELECT *, false
      FROM audit SEMI JOIN reloaded_days ON feed = source AND day = pickup_datetime::DATE)
GROUP BY ALL
HAVING copies_before <> copies_after
