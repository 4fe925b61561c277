SELECT CAST(row_number() OVER (ORDER BY initiated_year DESC, recalls_rolling_3yr DESC, firm_key) AS INT) AS pos,
       firm_key, initiated_year, recalls_rolling_3yr, firm_flag
FROM gold_firm_scorecard
