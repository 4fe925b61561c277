SELECT ingest_seq, initiated_on, reported_on, swapped FROM repaired
