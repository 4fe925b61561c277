SELECT s.recalls AS silver_recalls, s.distinct_firms, s.class_i, s.stale_ongoing,
       round(s.avg_name_variants, 2) AS avg_name_variants,
       f.example_name AS top_firm, f.firm_flag AS top_firm_flag, f.recalls_rolling_3yr AS top_firm_3yr,
       t.state AS worst_state, t.initiated_year AS worst_state_year, t.class_i_per_million AS worst_state_class_i_per_m
FROM quality_snapshot s
LEFT JOIN (
    SELECT * FROM gold_firm_scorecard
    WHERE (firm_key, initiated_year) IN (SELECT firm_key, max(initiated_year) FROM gold_firm_scorecard GROUP BY firm_key)
    ORDER BY CASE firm_flag WHEN 'chronic_high_severity' THEN 0 WHEN 'chronic' THEN 1 WHEN 'acute_severe' THEN 2
             ELSE 3 END, recalls_rolling_3yr DESC, firm_key
    LIMIT 1
) f ON true
LEFT JOIN (
    SELECT * FROM gold_state_year WHERE initiated_year = (SELECT max(initiated_year) FROM gold_state_year)
    ORDER BY class_i_per_million DESC, state LIMIT 1
) t ON true
