SELECT e.event_id, f.firm_key, e.recalls, e.worst_class_rank, e.open_recalls, e.first_initiated_on,
       coalesce(s.states, 0) AS states
FROM (
    SELECT nullif(event_id, '') AS event_id, count(*) AS recalls, min(class_rank) AS worst_class_rank,
           count(*) FILTER (WHERE status = 'Ongoing' AND is_stale_ongoing = 0) AS open_recalls,
           min(initiated_on) AS first_initiated_on
    FROM cleaned GROUP BY 1
) e
JOIN (
    SELECT event_id, firm_key FROM (
        SELECT nullif(event_id, '') AS event_id, firm_key,
               row_number() OVER (PARTITION BY nullif(event_id, '') ORDER BY count(*) DESC, firm_key) AS place
        FROM cleaned GROUP BY 1, 2
    ) WHERE place = 1
) f ON f.event_id IS NOT DISTINCT FROM e.event_id
LEFT JOIN (
    SELECT event_id, count(DISTINCT state) AS states
    FROM (SELECT nullif(event_id, '') AS event_id, unnest(states) AS state FROM cleaned) GROUP BY 1
) s ON s.event_id IS NOT DISTINCT FROM e.event_id
