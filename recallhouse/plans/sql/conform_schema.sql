SELECT ingest_seq, recall_number, event_id, classification, status, recalling_firm AS recalling_firm_raw, city,
       state AS firm_state, country, product_description, product_quantity, reason_for_recall, distribution_pattern,
       voluntary_mandated, recall_initiation_date, report_date, center_classification_date, termination_date
FROM enforcement_raw
