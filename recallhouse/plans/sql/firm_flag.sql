SELECT firm_key, initiated_year, firm_flag FROM gold_firm_scorecard
