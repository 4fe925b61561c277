, ends AS (
    SELECT unnest(range(min(year(landed_at)), max(year(landed_at)) + 1)) AS cutoff_year FROM enforcement_raw
),
known AS (
    SELECT e.cutoff_year, r.firm_key, r.initiated_year, r.is_class_i FROM ends e JOIN record_rules r ON year(r.landed_at) <= e.cutoff_year
    QUALIFY row_number() OVER (PARTITION BY e.cutoff_year, r.recall_number ORDER BY r.ingest_seq) = 1
),
years AS (
    SELECT cutoff_year, firm_key, initiated_year, count(*) AS recalls, sum(is_class_i) AS class_i FROM known
    WHERE initiated_year IS NOT NULL GROUP BY ALL
),
rolling AS (
    SELECT *, CAST(sum(recalls) OVER (PARTITION BY cutoff_year, firm_key ORDER BY initiated_year
        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS recalls_rolling_3yr FROM years
),
listed AS (
    SELECT cutoff_year, firm_key, initiated_year, recalls_rolling_3yr,
        CASE WHEN recalls_rolling_3yr >= 12 AND 100 * class_i >= 40 * recalls THEN 'chronic_high_severity'
             WHEN recalls_rolling_3yr >= 12 THEN 'chronic' WHEN 100 * class_i >= 50 * recalls THEN 'acute_severe' ELSE 'watch' END AS firm_flag
    FROM rolling QUALIFY row_number() OVER (PARTITION BY cutoff_year, firm_key ORDER BY initiated_year DESC) = 1
),
every AS (SELECT cutoff_year, firm_key FROM ends, (SELECT DISTINCT firm_key FROM listed))
SELECT CAST(e.cutoff_year AS INT) AS cutoff_year, e.firm_key, p.firm_flag AS previous_flag, n.firm_flag, n.initiated_year, n.recalls_rolling_3yr
FROM every e LEFT JOIN listed n ON n.cutoff_year = e.cutoff_year AND n.firm_key = e.firm_key
LEFT JOIN listed p ON p.cutoff_year = e.cutoff_year - 1 AND p.firm_key = e.firm_key
WHERE n.firm_flag IS DISTINCT FROM p.firm_flag
