, latest AS (
    SELECT initiated_on, terminated_on, is_class_i FROM (
        SELECT * FROM record_rules WHERE recall_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY ingest_seq DESC) = 1
    ) WHERE initiated_on IS NOT NULL AND ((terminated_on IS NULL AND status = 'Ongoing') OR terminated_on > initiated_on)
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(initiated_on) FROM latest)),
        date_trunc('month', (SELECT max(landed_at) FROM enforcement_raw)), INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT m.month, count(*) FILTER (WHERE date_trunc('month', initiated_on) = m.month) AS opened,
    count(*) FILTER (WHERE date_trunc('month', terminated_on) = m.month) AS closed,
    count(*) FILTER (WHERE initiated_on <= last_day(m.month) AND coalesce(terminated_on > last_day(m.month), true)) AS open_recalls,
    count(*) FILTER (WHERE initiated_on <= last_day(m.month) AND coalesce(terminated_on > last_day(m.month), true) AND is_class_i = 1)
        AS open_class_i,
    avg(last_day(m.month) - initiated_on) FILTER (WHERE initiated_on <= last_day(m.month) AND coalesce(terminated_on > last_day(m.month), true))
        AS avg_days_open
FROM months m, latest GROUP BY m.month
