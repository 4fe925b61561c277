SELECT * FROM silver_recall
