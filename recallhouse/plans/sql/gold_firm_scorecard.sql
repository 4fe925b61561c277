SELECT * FROM gold_firm_scorecard
