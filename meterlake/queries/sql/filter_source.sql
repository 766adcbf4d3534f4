SELECT * FROM silver WHERE source = 'yellow'
