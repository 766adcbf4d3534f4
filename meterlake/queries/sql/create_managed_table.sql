SELECT * FROM silver WHERE source = 'green'
