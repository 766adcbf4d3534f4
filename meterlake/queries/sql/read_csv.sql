SELECT * FROM landed
