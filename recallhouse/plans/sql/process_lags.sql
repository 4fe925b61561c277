SELECT ingest_seq, days_to_report, days_to_classify FROM record_rules
