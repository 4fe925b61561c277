SELECT name, value, threshold, comparator,
       coalesce(CASE WHEN comparator = '<=' THEN value <= threshold ELSE value >= threshold END, false) AS passed
FROM (    SELECT 'pct_missing_init_date' AS name, 100.0 * missing_init_date / greatest(recalls, 1) AS value,
           8.0 AS threshold, '<=' AS comparator FROM quality_snapshot
    UNION ALL SELECT 'pct_stale_ongoing', 100.0 * stale_ongoing / greatest(recalls, 1), 15.0, '<=' FROM quality_snapshot
    UNION ALL SELECT 'pct_unparsed_exposure', 100.0 * unparsed_exposure / greatest(recalls, 1), 20.0, '<='
              FROM quality_snapshot
    UNION ALL SELECT 'avg_name_variants', avg_name_variants, 1.05, '>=' FROM quality_snapshot
    UNION ALL SELECT 'class_i_share', 100.0 * class_i / greatest(recalls, 1), 5.0, '>=' FROM quality_snapshot) WHERE name = 'avg_name_variants'
