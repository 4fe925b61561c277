, hazards AS (
    SELECT * FROM (VALUES (0, 'listeria', 'listeria'), (1, 'salmonella', 'salmonella'), (2, 'ecoli', 'e\.?\s*coli|o157'),
        (3, 'botulinum', 'botulin'), (4, 'allergen_milk', 'undeclared milk|milk allergen'),
        (5, 'allergen_peanut', 'undeclared peanut|peanut allergen'), (6, 'allergen_egg', 'undeclared egg'),
        (7, 'allergen_other', 'undeclared (soy|wheat|tree nut|sulfite|allergen)'), (8, 'foreign_metal', 'metal'),
        (9, 'foreign_plastic', 'plastic'), (10, 'mold', '\bmold\b|mould'),
        (11, 'label', 'mislabel|net weight|expiration|color additive')) AS h (place, hazard, pattern)
),
named AS (
    SELECT r.ingest_seq, sum(CASE WHEN regexp_matches(r.reason_for_recall, '(?i)' || h.pattern) THEN 1 << h.place ELSE 0 END)::BIGINT AS mask
    FROM cleaned r, hazards h WHERE r.reason_for_recall IS NOT NULL GROUP BY r.ingest_seq
),
masks AS (SELECT mask, count(*) AS n FROM named GROUP BY mask),
sets AS (
    SELECT s.s AS members, sum(n) AS recalls FROM range(0, 4096) AS s (s) JOIN masks ON (mask & s.s) = s.s GROUP BY s.s
),
parts AS (
    SELECT s.members, s.recalls, h.place, h.hazard, one.recalls / t.recalls AS share, t.recalls AS total
    FROM sets s JOIN hazards h ON (s.members >> h.place) & 1 = 1 JOIN sets one ON one.members = 1 << h.place JOIN sets t ON t.members = 0
)
SELECT string_agg(hazard, '+' ORDER BY place) AS hazards, CAST(count(*) AS INT) AS n_hazards, CAST(first(recalls) AS BIGINT) AS recalls,
       first(recalls) / (first(total) * product(share)) AS lift
FROM parts GROUP BY members HAVING count(*) > 1
