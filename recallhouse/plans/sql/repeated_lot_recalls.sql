, ranged AS (
    SELECT recall_number, firm_key, initiated_on, TRY_CAST(lots[2] AS BIGINT) AS a, TRY_CAST(lots[3] AS BIGINT) AS b FROM (
        SELECT *, string_split(regexp_extract(code_info,
            '(?i:\blot codes) ([0-9]{1,9})[A-Z]? (?i:through) ([0-9]{1,9})[A-Z]?\b'), ' ') AS words,
            ['', regexp_replace(words[3], '[^0-9]', ''), regexp_replace(words[5], '[^0-9]', '')] AS lots
        FROM cleaned WHERE recall_number IS NOT NULL AND initiated_on IS NOT NULL AND firm_key != 'UNKNOWN'
    )
)
SELECT r.recall_number, r.firm_key, first(e.recall_number ORDER BY e.initiated_on DESC, e.recall_number) AS earlier_recall_number,
       CAST(min(r.initiated_on - e.initiated_on) AS INT) AS days_between
FROM ranged r JOIN ranged e ON e.firm_key = r.firm_key AND e.initiated_on < r.initiated_on AND e.a <= r.b AND r.a <= e.b
WHERE r.a <= r.b AND e.a <= e.b GROUP BY r.recall_number, r.firm_key
