SELECT month, total AS total_amount_sum FROM monthly_totals WHERE origin = 'export'
