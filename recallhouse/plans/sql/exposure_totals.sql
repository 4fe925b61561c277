SELECT e.state, r.initiated_year, r.hazard_tag, count(*) AS exposures, count(DISTINCT r.recall_number) AS recalls,
       count(DISTINCT CASE WHEN r.is_class_i = 1 THEN r.recall_number END) AS class_i_recalls
FROM silver_exposure e JOIN silver_recall r ON r.recall_number = e.recall_number
WHERE e.state IS NOT NULL AND r.initiated_year IS NOT NULL
GROUP BY CUBE (e.state, r.initiated_year, r.hazard_tag) HAVING count(*) > 0
