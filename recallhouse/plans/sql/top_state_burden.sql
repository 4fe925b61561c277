SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY class_i_per_million DESC, state) AS INT) AS pos,
           state, initiated_year, class_i_per_million
    FROM gold_state_year WHERE initiated_year = (SELECT max(initiated_year) FROM gold_state_year)
) WHERE pos <= 15
