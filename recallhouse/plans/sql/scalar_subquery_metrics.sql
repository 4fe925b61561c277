SELECT unparsed_exposure, avg_name_variants FROM quality_snapshot
