SELECT CAST(row_number() OVER (ORDER BY initiated_year, initiated_month, hazard_tag) AS INT) AS pos,
       hazard_tag, initiated_year, initiated_month, recalls
FROM gold_hazard_month
