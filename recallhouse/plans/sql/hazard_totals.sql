SELECT hazard_tag, CAST(sum(recalls) AS BIGINT) AS recalls FROM gold_hazard_month GROUP BY hazard_tag
