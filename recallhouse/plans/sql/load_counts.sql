SELECT (SELECT count(*) FROM cleaned) AS silver_recalls, (SELECT count(*) FROM enforcement_raw) AS bronze_rows
