SELECT CAST(row_number() OVER (ORDER BY initiated_year, class_i_per_million DESC, state) AS INT) AS pos,
       state, initiated_year, class_i_per_million
FROM gold_state_year
