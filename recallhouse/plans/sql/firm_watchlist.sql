SELECT *, CAST(row_number() OVER (ORDER BY
        CASE firm_flag WHEN 'chronic_high_severity' THEN 0 WHEN 'chronic' THEN 1 WHEN 'acute_severe' THEN 2 ELSE 3 END,
        recalls_rolling_3yr DESC, firm_key) AS INT) AS watch_rank
FROM gold_firm_scorecard
WHERE (firm_key, initiated_year) IN (SELECT firm_key, max(initiated_year) FROM gold_firm_scorecard GROUP BY firm_key)
