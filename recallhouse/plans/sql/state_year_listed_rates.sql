SELECT state, initiated_year, CAST(pop_k AS INT) AS pop_k, listed_exposures, listed_class_i,
    ((2 * 1000 * 1000 * listed_exposures + pop_k) // (2 * pop_k)) / 1000.0 AS listed_per_million,
    ((2 * 1000 * 1000 * listed_class_i + pop_k) // (2 * pop_k)) / 1000.0 AS listed_class_i_per_million
FROM (
    SELECT state, initiated_year, pop_k, CAST(count(*) AS BIGINT) AS listed_exposures,
           CAST(sum(is_class_i) AS BIGINT) AS listed_class_i
    FROM bridge_dated WHERE exposure_basis = 'listed' GROUP BY state, initiated_year, pop_k
)
