SELECT firm_key, initiated_year, prev_year_recalls FROM gold_firm_scorecard
