, aged AS (
    SELECT hazard_tag, CAST(date_trunc('month', initiated_on) AS DATE) AS month,
        date_diff('month', date_trunc('month', initiated_on), l.last_month) AS age,
        greatest(0, date_diff('month', date_trunc('month', initiated_on), date_trunc('month', landed_at))) AS delay
    FROM cleaned, (SELECT date_trunc('month', max(landed_at)) AS last_month FROM enforcement_raw) l
    WHERE initiated_on IS NOT NULL AND date_trunc('month', initiated_on) <= l.last_month
),
growth AS (
    SELECT d, CASE WHEN count(*) FILTER (WHERE delay <= d - 1) = 0 THEN 1
                   ELSE count(*) FILTER (WHERE delay <= d) / count(*) FILTER (WHERE delay <= d - 1) END AS growth
    FROM range(1, (SELECT max(age) + 1 FROM aged)) AS g (d) JOIN aged ON age >= d GROUP BY d
)
SELECT hazard_tag, month, count(*) AS recalls_known,
       count(*) * coalesce((SELECT product(growth) FROM growth WHERE d > any_value(a.age)), 1) AS recalls_expected
FROM aged a GROUP BY hazard_tag, month
