SELECT recall_number, source,
    coalesce(nullif(trim(regexp_replace(regexp_replace(regexp_replace(
        replace(lower(recalling_firm), '&', ' and '),
        '(?i)\b(incorporated|inc\.?|l\.?l\.?c\.?|l\.?p\.?|corp\.?|corporation|co\.?|company|ltd\.?)\b', ' ', 'g'),
        '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')), ''), 'UNKNOWN') AS firm_key,
    CASE WHEN p_init > p_report THEN p_report ELSE p_init END AS initiated_on,
    CASE
        WHEN reason_for_recall IS NULL THEN 'unspecified'
        WHEN regexp_matches(reason_for_recall, '(?i)listeria') THEN 'listeria'
        WHEN regexp_matches(reason_for_recall, '(?i)salmonella') THEN 'salmonella'
        WHEN regexp_matches(reason_for_recall, '(?i)e\.?\s*coli|o157') THEN 'ecoli'
        WHEN regexp_matches(reason_for_recall, '(?i)botulin') THEN 'botulinum'
        WHEN regexp_matches(reason_for_recall, '(?i)undeclared milk|milk allergen') THEN 'allergen_milk'
        WHEN regexp_matches(reason_for_recall, '(?i)undeclared peanut|peanut allergen') THEN 'allergen_peanut'
        WHEN regexp_matches(reason_for_recall, '(?i)undeclared egg') THEN 'allergen_egg'
        WHEN regexp_matches(reason_for_recall, '(?i)undeclared (soy|wheat|tree nut|sulfite|allergen)') THEN 'allergen_other'
        WHEN regexp_matches(reason_for_recall, '(?i)metal') THEN 'foreign_metal'
        WHEN regexp_matches(reason_for_recall, '(?i)plastic') THEN 'foreign_plastic'
        WHEN regexp_matches(reason_for_recall, '(?i)\bmold\b|mould') THEN 'mold'
        WHEN regexp_matches(reason_for_recall, '(?i)mislabel|net weight|expiration|color additive') THEN 'label'
        ELSE 'other'
    END AS hazard_tag,
    CASE WHEN classification IS NOT DISTINCT FROM 'Class I' THEN 1 ELSE 0 END AS is_class_i
FROM (
    SELECT *,
        CASE WHEN length(d_init) = 8 AND TRY_CAST(substr(d_init, 1, 4) AS INT) BETWEEN 1990 AND 2030
             THEN CAST(try_strptime(d_init, '%Y%m%d') AS DATE) END AS p_init,
        CASE WHEN length(d_report) = 8 AND TRY_CAST(substr(d_report, 1, 4) AS INT) BETWEEN 1990 AND 2030
             THEN CAST(try_strptime(d_report, '%Y%m%d') AS DATE) END AS p_report
    FROM (
        SELECT *, regexp_replace(recall_initiation_date, '[^0-9]', '', 'g') AS d_init,
                  regexp_replace(report_date, '[^0-9]', '', 'g') AS d_report
        FROM (
            SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY s, a, b) AS rn FROM (
                SELECT recall_number, recalling_firm, reason_for_recall, classification, recall_initiation_date,
                       report_date, 'file' AS source, 0 AS s, ingest_seq AS a, 0 AS b
                FROM enforcement_raw
                UNION ALL
                SELECT recall_number, recalling_firm, reason_for_recall, classification, recall_initiation_date,
                       report_date, 'api' AS source, 1 AS s, page_id AS a, position AS b
                FROM (SELECT p.page_id, CAST(r.key AS INT) AS position,
       r.value ->> 'recall_number' AS recall_number,
       r.value ->> 'event_id' AS event_id,
       r.value ->> 'classification' AS classification,
       r.value ->> 'status' AS status,
       r.value ->> 'recalling_firm' AS recalling_firm,
       r.value ->> 'city' AS city,
       r.value ->> 'state' AS state,
       r.value ->> 'country' AS country,
       r.value ->> 'product_description' AS product_description,
       r.value ->> 'product_quantity' AS product_quantity,
       r.value ->> 'reason_for_recall' AS reason_for_recall,
       r.value ->> 'distribution_pattern' AS distribution_pattern,
       r.value ->> 'voluntary_mandated' AS voluntary_mandated,
       r.value ->> 'recall_initiation_date' AS recall_initiation_date,
       r.value ->> 'report_date' AS report_date,
       r.value ->> 'center_classification_date' AS center_classification_date,
       r.value ->> 'termination_date' AS termination_date,
       r.value ->> 'code_info' AS code_info,
       r.value ->> 'product_type' AS product_type,
       r.value ->> 'address_1' AS address_1,
       r.value ->> 'postal_code' AS postal_code,
       r.value ->> 'initial_firm_notification' AS initial_firm_notification,
       r.value ->> 'more_code_info' AS more_code_info,
       coalesce(r.value ->> 'fei_number', r.value -> 'openfda' ->> 'fei_number') AS fei_number
FROM (
    SELECT page_id, body FROM api_pages
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.results') = 'ARRAY'
) p, json_each(p.body, '$.results') r
)
            )
        ) WHERE rn = 1
    )
)
