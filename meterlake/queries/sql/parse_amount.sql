SELECT amount_text AS text, total_amount FROM exported WHERE source = 'yellow'
