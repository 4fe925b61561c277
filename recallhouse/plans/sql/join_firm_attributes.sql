SELECT f.firm_key, f.initiated_year, f.recalls, d.example_name, d.n_name_variants, d.firm_state
FROM firm_year f JOIN silver_firm d USING (firm_key)
