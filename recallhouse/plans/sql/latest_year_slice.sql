SELECT state, initiated_year, recall_exposures, class_i_per_million FROM gold_state_year
WHERE initiated_year = (SELECT max(initiated_year) FROM gold_state_year)
