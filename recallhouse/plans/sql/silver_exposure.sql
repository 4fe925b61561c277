SELECT * FROM silver_exposure
