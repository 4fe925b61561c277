SELECT hazard_tag, initiated_year, initiated_month, make_date(initiated_year, initiated_month, 1) AS period
FROM gold_hazard_month
