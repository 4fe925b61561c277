SELECT _nationwide AS label, is_nationwide, count(*) AS rows FROM record_rules
WHERE _nationwide IS NOT NULL GROUP BY 1, 2
