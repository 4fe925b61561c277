SELECT hazard_tag, initiated_year, initiated_month, recalls, class_i,
       CASE WHEN lag_n > 0 THEN lag_sum / lag_n END AS avg_days_to_classify
FROM hazard_month
