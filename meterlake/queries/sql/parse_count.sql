SELECT count_text AS text, passenger_count FROM exported WHERE source = 'yellow'
