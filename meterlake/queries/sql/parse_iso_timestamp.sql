SELECT pickup_text AS text, pickup_datetime FROM api_trips WHERE source = 'yellow'
