, fetched AS (
    SELECT p.page_id, CAST(r.key AS INT) AS position, p.fetched_at, r.value ->> 'recall_number' AS recall_number,
        nullif(r.value ->> 'status', '') AS status, nullif(r.value ->> 'classification', '') AS classification,
        coalesce(nullif(trim(regexp_replace(regexp_replace(regexp_replace(
            replace(lower(r.value ->> 'recalling_firm'), '&', ' and '),
            '(?i)\b(incorporated|inc\.?|l\.?l\.?c\.?|l\.?p\.?|corp\.?|corporation|co\.?|company|ltd\.?)\b', ' ', 'g'),
            '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')), ''), 'UNKNOWN') AS firm_key
    FROM (
        SELECT page_id, fetched_at, body FROM api_pages
        WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.results') = 'ARRAY'
    ) p, json_each(p.body, '$.results') r
),
same_recall AS (
    SELECT f.page_id, f.position, max(r.ingest_seq) AS last_seq FROM fetched f JOIN record_rules r
    ON r.recall_number = f.recall_number AND r.landed_at <= f.fetched_at GROUP BY ALL
),
same_firm AS (
    SELECT f.page_id, f.position, max(r.landed_at) AS firm_last_landed_at,
           count(DISTINCT CASE WHEN r.recall_number IS DISTINCT FROM f.recall_number THEN r.recall_number END) AS firm_recalls
    FROM fetched f JOIN record_rules r ON r.firm_key = f.firm_key AND r.landed_at <= f.fetched_at
    WHERE f.firm_key != 'UNKNOWN' GROUP BY ALL
)
SELECT f.page_id, f.position, f.recall_number,
    CASE WHEN k.last_seq IS NULL THEN 'new'
         WHEN f.status IS DISTINCT FROM nullif(r.status, '') OR f.classification IS DISTINCT FROM nullif(r.classification, '')
         THEN 'changed' ELSE 'same' END AS verdict,
    nullif(r.status, '') AS known_status, nullif(r.classification, '') AS known_classification, f.firm_key,
    coalesce(m.firm_recalls, 0) AS firm_recalls, m.firm_last_landed_at
FROM fetched f LEFT JOIN same_recall k USING (page_id, position)
LEFT JOIN enforcement_raw r ON r.ingest_seq = k.last_seq AND r.recall_number = f.recall_number
LEFT JOIN same_firm m USING (page_id, position)
