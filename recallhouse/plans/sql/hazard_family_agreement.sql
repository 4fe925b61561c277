SELECT _hazard_family AS hazard_family, hazard_tag, count(*) AS rows FROM record_rules
WHERE _hazard_family IS NOT NULL GROUP BY 1, 2
