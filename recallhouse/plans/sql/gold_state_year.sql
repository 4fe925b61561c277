SELECT * FROM gold_state_year
