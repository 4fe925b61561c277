SELECT ingest_seq, initiated_year, initiated_month FROM record_rules
