SELECT * EXCLUDE (_canonical_firm, _hazard_family, _nationwide) FROM enforcement_raw
