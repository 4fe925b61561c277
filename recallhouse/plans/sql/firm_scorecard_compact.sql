SELECT firm_key, example_name, n_name_variants, initiated_year, recalls, class_i, class_i_pct, recalls_rolling_3yr,
       firm_flag
FROM gold_firm_scorecard
