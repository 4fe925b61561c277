SELECT recall_number, version_no, classification, status, records, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version_no) OVER w IS NULL AS is_current
FROM (
    SELECT recall_number, CAST(version AS INT) AS version_no, first(classification) AS classification,
           first(status) AS status, count(*) AS records, first(landed_at ORDER BY place) AS valid_from
    FROM (
        SELECT *, sum(is_new) OVER (PARTITION BY recall_number ORDER BY place) AS version
        FROM (
            SELECT *, CASE WHEN place > 1
                            AND classification IS NOT DISTINCT FROM lag(classification) OVER (PARTITION BY recall_number ORDER BY place)
                            AND status IS NOT DISTINCT FROM lag(status) OVER (PARTITION BY recall_number ORDER BY place)
                           THEN 0 ELSE 1 END AS is_new
            FROM (
                SELECT recall_number, landed_at, nullif(classification, '') AS classification, nullif(status, '') AS status,
                       row_number() OVER (PARTITION BY recall_number ORDER BY ingest_seq, landed_at NULLS FIRST,
                           nullif(classification, '') NULLS FIRST, nullif(status, '') NULLS FIRST) AS place
                FROM enforcement_raw WHERE recall_number IS NOT NULL
            )
        )
    ) GROUP BY recall_number, version
)
WINDOW w AS (PARTITION BY recall_number ORDER BY version_no)
