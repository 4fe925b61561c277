SELECT state, pop_k, initiated_year, recall_exposures, class_i_exposures, listed_exposures FROM gold_state_year
