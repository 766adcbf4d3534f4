SELECT * FROM audit
