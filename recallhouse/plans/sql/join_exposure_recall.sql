SELECT e.recall_number, e.state, e.exposure_basis, r.initiated_year, r.is_class_i, r.is_nationwide
FROM silver_exposure e JOIN cleaned r ON e.recall_number = r.recall_number
