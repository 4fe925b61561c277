SELECT DISTINCT recalling_firm, firm_key FROM record_rules
