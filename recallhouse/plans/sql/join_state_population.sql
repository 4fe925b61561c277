SELECT recall_number, state, initiated_year, CAST(pop_k AS INT) AS pop_k FROM bridge_dated
