SELECT state, CAST(pop_k AS INT) AS pop_k FROM state_population
