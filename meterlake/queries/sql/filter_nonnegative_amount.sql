SELECT * FROM audit WHERE total_amount >= 0
