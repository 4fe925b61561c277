, texts AS (
    SELECT recall_number, regexp_extract_all(lower(coalesce(reason_for_recall, '') || ' ' || coalesce(product_description, '')),
        '[a-z0-9]+') AS words FROM cleaned WHERE recall_number IS NOT NULL
),
asked AS (
    SELECT query_id, unnest(string_split(query, ' ')) AS word FROM (VALUES
        (1, 'listeria soft ripened cheese'), (2, 'undeclared milk chocolate'), (3, 'metal baby food'), (4, 'glass fragments'),
        (5, 'salmonella peanut butter')) AS q (query_id, query)
),
found AS (
    SELECT a.query_id, a.word, t.recall_number, len(t.words) AS length, len(list_filter(t.words, lambda w: w = a.word)) AS times
    FROM asked a JOIN texts t ON list_contains(t.words, a.word)
),
rarity AS (
    SELECT query_id, word, ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity
    FROM found GROUP BY query_id, word
),
scored AS (
    SELECT query_id, recall_number, round(sum(rarity * 2.2 * times / (
        times + 0.3 + 0.9 * length / (SELECT avg(len(words)) FROM texts))), 6) AS score
    FROM found JOIN rarity USING (query_id, word) GROUP BY query_id, recall_number
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, recall_number) AS INT) AS rank, recall_number, score
FROM scored QUALIFY rank <= 10
