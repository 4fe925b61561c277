SELECT firm_key, initiated_year, recalls, class_i, CASE WHEN lag_n > 0 THEN lag_sum / lag_n END AS avg_days_to_report
FROM firm_year
