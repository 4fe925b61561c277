SELECT DISTINCT reason_for_recall, hazard_tag FROM record_rules
