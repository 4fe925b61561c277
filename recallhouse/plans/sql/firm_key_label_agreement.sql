SELECT c.canonical_firm, c.rows, c.raw_names, k.firm_keys, k.shared_keys
FROM (
    SELECT _canonical_firm AS canonical_firm, count(*) AS rows, count(DISTINCT recalling_firm) AS raw_names
    FROM record_rules WHERE _canonical_firm IS NOT NULL GROUP BY 1
) c JOIN (
    SELECT p.canonical_firm, count(*) AS firm_keys, count(*) FILTER (WHERE o.owners > 1) AS shared_keys
    FROM (SELECT DISTINCT _canonical_firm AS canonical_firm, firm_key FROM record_rules
          WHERE _canonical_firm IS NOT NULL) p
    JOIN (SELECT firm_key, count(DISTINCT _canonical_firm) AS owners FROM record_rules
          WHERE _canonical_firm IS NOT NULL GROUP BY firm_key) o USING (firm_key)
    GROUP BY p.canonical_firm
) k USING (canonical_firm)
