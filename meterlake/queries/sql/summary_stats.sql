SELECT * EXCLUDE (origin) FROM monthly_statistics WHERE origin = 'export'
