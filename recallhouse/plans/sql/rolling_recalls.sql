SELECT firm_key, initiated_year, recalls, recalls_rolling_3yr FROM gold_firm_scorecard
