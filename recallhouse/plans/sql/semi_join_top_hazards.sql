SELECT hazard_tag, initiated_year, initiated_month, recalls, class_i FROM gold_hazard_month
WHERE hazard_tag IN (
    SELECT hazard_tag FROM gold_hazard_month GROUP BY hazard_tag ORDER BY sum(recalls) DESC, hazard_tag LIMIT 6)
