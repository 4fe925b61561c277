SELECT 'bronze_enforcement' AS table_name, (SELECT count(*) FROM enforcement_raw) AS row_count
UNION ALL SELECT 'dim_state', (SELECT count(*) FROM state_population)
UNION ALL SELECT 'silver_recall', (SELECT count(*) FROM silver_recall)
UNION ALL SELECT 'silver_firm', (SELECT count(*) FROM silver_firm)
UNION ALL SELECT 'silver_exposure', (SELECT count(*) FROM silver_exposure)
UNION ALL SELECT 'gold_firm_scorecard', (SELECT count(*) FROM gold_firm_scorecard)
UNION ALL SELECT 'gold_state_year', (SELECT count(*) FROM gold_state_year)
UNION ALL SELECT 'gold_hazard_month', (SELECT count(*) FROM gold_hazard_month)
