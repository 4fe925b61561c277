SELECT hazard_tag, initiated_year, recalls, share_pct,
       round(share_pct - lag(share_pct) OVER (PARTITION BY hazard_tag ORDER BY initiated_year), 1) AS share_change
FROM (
    SELECT t.hazard_tag, y.initiated_year, CAST(coalesce(sum(m.recalls), 0) AS BIGINT) AS recalls,
           ((2 * 1000 * coalesce(sum(m.recalls), 0) + y.total) // (2 * y.total)) / 10.0 AS share_pct
    FROM (SELECT DISTINCT hazard_tag FROM gold_hazard_month) t
    CROSS JOIN (SELECT initiated_year, CAST(sum(recalls) AS BIGINT) AS total FROM gold_hazard_month GROUP BY 1) y
    LEFT JOIN gold_hazard_month m ON m.hazard_tag = t.hazard_tag AND m.initiated_year = y.initiated_year
    GROUP BY t.hazard_tag, y.initiated_year, y.total
)
