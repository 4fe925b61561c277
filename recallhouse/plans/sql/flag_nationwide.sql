SELECT DISTINCT distribution_pattern, is_nationwide FROM record_rules
