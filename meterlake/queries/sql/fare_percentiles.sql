SELECT source, vendor_id, trips,
       amounts[(trips * 25 + 99) // 100] AS p25, amounts[(trips * 50 + 99) // 100] AS p50,
       amounts[(trips * 75 + 99) // 100] AS p75, amounts[(trips * 95 + 99) // 100] AS p95,
       amounts[(trips * 99 + 99) // 100] AS p99
FROM (SELECT source, vendor_id, count(*) AS trips,
             list(total_amount ORDER BY total_amount) AS amounts
      FROM silver GROUP BY ALL)
