SELECT hazard_tag, initiated_year, initiated_month, class_i, class_i_cumulative FROM gold_hazard_month
