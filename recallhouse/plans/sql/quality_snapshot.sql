SELECT * FROM quality_snapshot
