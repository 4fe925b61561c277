SELECT firm_key, initiated_year, recalls, recalls_rolling_3yr, firm_flag FROM gold_firm_scorecard
WHERE (firm_key, initiated_year) IN (SELECT firm_key, max(initiated_year) FROM gold_firm_scorecard GROUP BY firm_key)
