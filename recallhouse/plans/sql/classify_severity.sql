SELECT ingest_seq, classification, class_rank, is_class_i FROM record_rules
