SELECT (SELECT count(*) FROM silver_recall) AS recalls, (SELECT count(*) FROM silver_firm) AS firms,
       (SELECT count(*) FROM silver_exposure) AS exposure_rows
