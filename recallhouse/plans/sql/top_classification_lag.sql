SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY mean_days_to_classify DESC NULLS LAST, hazard_tag) AS INT) AS pos,
           hazard_tag, mean_days_to_classify
    FROM (SELECT hazard_tag, avg(avg_days_to_classify) AS mean_days_to_classify FROM gold_hazard_month
          GROUP BY hazard_tag)
) WHERE pos <= 10
