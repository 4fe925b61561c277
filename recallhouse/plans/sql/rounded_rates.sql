SELECT state, initiated_year, exposures_per_million, class_i_per_million FROM gold_state_year
