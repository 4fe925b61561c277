SELECT firm_key, first(firm_key) OVER (PARTITION BY grp ORDER BY recalls DESC, firm_key) AS group_key, recalls,
       count(*) OVER (PARTITION BY grp) AS group_size,
       CAST(sum(recalls) OVER (PARTITION BY grp) AS BIGINT) AS group_recalls
FROM (
    WITH RECURSIVE keys AS (
        SELECT firm_key, count(*) AS recalls,
               array_to_string(list_filter(string_split(firm_key, ' '), lambda w: w <> 'and'), ' ') AS name
        FROM cleaned GROUP BY firm_key
    ),
    links AS (
        SELECT a.firm_key AS a, b.firm_key AS b FROM keys a, keys b
        WHERE a.name = b.name
           OR (length(a.name) >= 8 AND length(b.name) >= 8 AND levenshtein(a.name, b.name) = 1)
           OR (a.name LIKE '% %' AND starts_with(b.name, a.name || ' ') AND NOT contains(substr(b.name, length(a.name) + 2), ' '))
           OR (b.name LIKE '% %' AND starts_with(a.name, b.name || ' ') AND NOT contains(substr(a.name, length(b.name) + 2), ' '))
    ),
    reached AS (
        SELECT a, b FROM links
        UNION
        SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
    )
    SELECT k.firm_key, k.recalls, min(r.b) AS grp
    FROM keys k JOIN reached r ON r.a = k.firm_key GROUP BY k.firm_key, k.recalls
)
