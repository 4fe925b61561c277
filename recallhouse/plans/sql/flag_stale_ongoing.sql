SELECT ingest_seq, is_stale_ongoing FROM record_rules
