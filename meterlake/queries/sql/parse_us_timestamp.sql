SELECT pickup_text AS text, pickup_datetime FROM exported WHERE source = 'yellow'
