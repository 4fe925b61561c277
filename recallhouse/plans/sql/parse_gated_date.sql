SELECT ingest_seq, p_init AS initiation_date, p_report AS report_date, classified_on AS classification_date,
       terminated_on AS termination_date
FROM gated
