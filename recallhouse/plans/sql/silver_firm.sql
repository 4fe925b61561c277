SELECT * FROM silver_firm
