SELECT hazard_tag, avg(avg_days_to_classify) AS mean_days_to_classify FROM gold_hazard_month GROUP BY hazard_tag
