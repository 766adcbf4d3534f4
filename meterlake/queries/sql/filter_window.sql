SELECT * FROM audit_in_period
