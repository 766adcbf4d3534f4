SELECT count, format('{:,.2f}', mean) AS mean, format('{:,.2f}', stddev) AS stddev,
       format('{:,.2f}', min) AS min, format('{:,.2f}', max) AS max
FROM (SELECT * REPLACE (round_even(round(mean * 100, 6), 0) / 100 AS mean)
      FROM monthly_statistics WHERE origin = 'export')
