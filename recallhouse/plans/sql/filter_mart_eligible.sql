SELECT recall_number, firm_key, hazard_tag, initiated_year, initiated_month, is_class_i
FROM silver_recall WHERE initiated_year IS NOT NULL
