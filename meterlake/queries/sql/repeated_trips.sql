SELECT *, count(*) AS copies FROM audit GROUP BY ALL HAVING copies > 1
