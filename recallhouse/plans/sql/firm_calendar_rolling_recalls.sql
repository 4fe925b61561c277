SELECT a.firm_key, a.initiated_year, a.recalls, CAST(sum(b.recalls) AS BIGINT) AS recalls_3_calendar_years
FROM firm_year a JOIN firm_year b
  ON a.firm_key = b.firm_key AND b.initiated_year BETWEEN a.initiated_year - 2 AND a.initiated_year
GROUP BY a.firm_key, a.initiated_year, a.recalls
