SELECT ingest_seq, strftime(initiated_on, '%Y-%m-%d') AS initiated_on, strftime(reported_on, '%Y-%m-%d') AS reported_on,
       strftime(classified_on, '%Y-%m-%d') AS classified_on, strftime(terminated_on, '%Y-%m-%d') AS terminated_on
FROM repaired
