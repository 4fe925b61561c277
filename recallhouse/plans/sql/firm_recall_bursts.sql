, ordered AS (
    SELECT firm_key, initiated_on, is_class_i, hazard_tag,
           row_number() OVER (PARTITION BY firm_key ORDER BY initiated_on, ingest_seq) AS n FROM cleaned WHERE initiated_on IS NOT NULL
),
numbered AS (
    SELECT r.*, CAST(sum(CASE WHEN r.initiated_on - p.initiated_on <= 90 THEN 0 ELSE 1 END)
        OVER (PARTITION BY r.firm_key ORDER BY r.n) AS INT) AS burst_no
    FROM ordered r LEFT JOIN ordered p ON p.firm_key = r.firm_key AND p.n = r.n - 1
),
bursts AS (
    SELECT firm_key, burst_no, min(initiated_on) AS first_on, max(initiated_on) AS last_on, count(*) AS recalls,
           sum(is_class_i) AS class_i, count(DISTINCT hazard_tag) AS hazards FROM numbered GROUP BY firm_key, burst_no
)
SELECT b.*, CAST(b.first_on - p.last_on AS INT) AS quiet_days
FROM bursts b LEFT JOIN bursts p ON p.firm_key = b.firm_key AND p.burst_no = b.burst_no - 1
