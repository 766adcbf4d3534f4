SELECT total_amount, format('{:,.2f}', total_amount::DOUBLE) AS text FROM audit
