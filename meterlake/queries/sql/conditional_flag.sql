SELECT * FROM judged
