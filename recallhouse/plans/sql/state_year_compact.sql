SELECT state, pop_k, initiated_year, recall_exposures, class_i_exposures, exposures_per_million FROM gold_state_year
