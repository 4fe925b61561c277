SELECT page_id, position, recall_number, recalling_firm, state, fei_number FROM (
SELECT p.page_id, CAST(r.key AS INT) AS position,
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
