SELECT recall_number, min(ingest_seq) AS kept_seq, count(*) AS copies FROM enforcement_raw GROUP BY recall_number
