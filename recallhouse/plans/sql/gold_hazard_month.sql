SELECT * FROM gold_hazard_month
