SELECT distribution_pattern, any_value(states) AS states FROM record_states GROUP BY distribution_pattern
