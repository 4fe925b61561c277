-- Shared common table expressions: the cleaned, deduped recalls and the silver
-- tables, written plainly in DuckDB SQL over the view enforcement_raw (and
-- state_population). Each query statement is this prelude followed by its own SELECT.
raw_dates AS (
    SELECT *,
        regexp_replace(recall_initiation_date, '[^0-9]', '', 'g') AS d_init,
        regexp_replace(report_date, '[^0-9]', '', 'g') AS d_report,
        regexp_replace(center_classification_date, '[^0-9]', '', 'g') AS d_class,
        regexp_replace(termination_date, '[^0-9]', '', 'g') AS d_term
    FROM enforcement_raw
),
gated AS (
    SELECT *,
        CASE WHEN length(d_init) = 8 AND TRY_CAST(substr(d_init, 1, 4) AS INT) BETWEEN 1990 AND 2030
             THEN CAST(try_strptime(d_init, '%Y%m%d') AS DATE) END AS p_init,
        CASE WHEN length(d_report) = 8 AND TRY_CAST(substr(d_report, 1, 4) AS INT) BETWEEN 1990 AND 2030
             THEN CAST(try_strptime(d_report, '%Y%m%d') AS DATE) END AS p_report,
        CASE WHEN length(d_class) = 8 AND TRY_CAST(substr(d_class, 1, 4) AS INT) BETWEEN 1990 AND 2030
             THEN CAST(try_strptime(d_class, '%Y%m%d') AS DATE) END AS classified_on,
        CASE WHEN length(d_term) = 8 AND TRY_CAST(substr(d_term, 1, 4) AS INT) BETWEEN 1990 AND 2030
             THEN CAST(try_strptime(d_term, '%Y%m%d') AS DATE) END AS terminated_on
    FROM raw_dates
),
repaired AS (
    SELECT *,
        CASE WHEN p_init > p_report THEN p_report ELSE p_init END AS initiated_on,
        CASE WHEN p_init > p_report THEN p_init ELSE p_report END AS reported_on,
        CASE WHEN p_init > p_report THEN 1 ELSE 0 END AS swapped
    FROM gated
),
record_rules AS (
    SELECT *,
        coalesce(nullif(trim(regexp_replace(regexp_replace(regexp_replace(
            replace(lower(recalling_firm), '&', ' and '),
            '(?i)\b(incorporated|inc\.?|l\.?l\.?c\.?|l\.?p\.?|corp\.?|corporation|co\.?|company|ltd\.?)\b', ' ', 'g'),
            '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')), ''), 'UNKNOWN') AS firm_key,
        CASE
            WHEN reason_for_recall IS NULL THEN 'unspecified'
            WHEN regexp_matches(reason_for_recall, '(?i)listeria') THEN 'listeria'
            WHEN regexp_matches(reason_for_recall, '(?i)salmonella') THEN 'salmonella'
            WHEN regexp_matches(reason_for_recall, '(?i)e\.?\s*coli|o157') THEN 'ecoli'
            WHEN regexp_matches(reason_for_recall, '(?i)botulin') THEN 'botulinum'
            WHEN regexp_matches(reason_for_recall, '(?i)undeclared milk|milk allergen') THEN 'allergen_milk'
            WHEN regexp_matches(reason_for_recall, '(?i)undeclared peanut|peanut allergen') THEN 'allergen_peanut'
            WHEN regexp_matches(reason_for_recall, '(?i)undeclared egg') THEN 'allergen_egg'
            WHEN regexp_matches(reason_for_recall, '(?i)undeclared (soy|wheat|tree nut|sulfite|allergen)') THEN 'allergen_other'
            WHEN regexp_matches(reason_for_recall, '(?i)metal') THEN 'foreign_metal'
            WHEN regexp_matches(reason_for_recall, '(?i)plastic') THEN 'foreign_plastic'
            WHEN regexp_matches(reason_for_recall, '(?i)\bmold\b|mould') THEN 'mold'
            WHEN regexp_matches(reason_for_recall, '(?i)mislabel|net weight|expiration|color additive') THEN 'label'
            ELSE 'other'
        END AS hazard_tag,
        CASE classification WHEN 'Class I' THEN 1 WHEN 'Class II' THEN 2 WHEN 'Class III' THEN 3 END AS class_rank,
        CASE WHEN classification IS NOT DISTINCT FROM 'Class I' THEN 1 ELSE 0 END AS is_class_i,
        CASE WHEN coalesce(regexp_matches(distribution_pattern,
                 '(?i)nation[- ]?wide|throughout the (united states|us)\b'), false) THEN 1 ELSE 0 END AS is_nationwide,
        CASE WHEN status IS NOT DISTINCT FROM 'Ongoing' AND terminated_on IS NOT NULL THEN 1 ELSE 0 END
            AS is_stale_ongoing,
        TRY_CAST(replace(nullif(regexp_extract(product_quantity, '([0-9][0-9,]*)', 1), ''), ',', '') AS DOUBLE)
            AS qty_cases,
        CAST(reported_on - initiated_on AS INT) AS days_to_report,
        CAST(classified_on - reported_on AS INT) AS days_to_classify,
        CAST(year(initiated_on) AS INT) AS initiated_year,
        CAST(month(initiated_on) AS INT) AS initiated_month
    FROM repaired
),
record_states AS (
    SELECT *,
        CASE
            WHEN distribution_pattern IS NULL THEN CAST([] AS VARCHAR[])
            WHEN is_nationwide = 1 THEN ['AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA',
                'KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH',
                'OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR']
            ELSE list_filter(all_codes, lambda x, i: list_position(all_codes, x) = i)
        END AS states
    FROM (SELECT *, regexp_extract_all(upper(distribution_pattern),
            '\b(AL|AK|AZ|AR|CA|CO|CT|DE|FL|GA|HI|ID|IL|IN|IA|KS|KY|LA|ME|MD|MA|MI|MN|MS|MO|MT|NE|NV|NH|NJ|NM|NY|NC|ND|OH|OK|OR|PA|RI|SC|SD|TN|TX|UT|VT|VA|WA|WV|WI|WY|DC|PR)\b', 1)
            AS all_codes FROM record_rules)
),
cleaned AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY ingest_seq) AS rn FROM record_states
    ) WHERE rn = 1
),
silver_recall AS (
    SELECT recall_number, event_id, classification, class_rank, is_class_i, status, is_stale_ongoing, firm_key,
        recalling_firm AS recalling_firm_raw, state AS firm_state, hazard_tag, reason_for_recall,
        product_description, qty_cases, is_nationwide, initiated_on, reported_on, classified_on, terminated_on,
        days_to_report, days_to_classify, initiated_year, initiated_month, voluntary_mandated
    FROM cleaned
),
silver_firm AS (
    SELECT k.firm_key, n.example_name, coalesce(n.n_name_variants, 0) AS n_name_variants, s.firm_state
    FROM (SELECT DISTINCT firm_key FROM cleaned) k
    LEFT JOIN (
        SELECT firm_key, arg_min(recalling_firm, ingest_seq) AS example_name,
               CAST(count(DISTINCT recalling_firm) AS BIGINT) AS n_name_variants
        FROM cleaned WHERE recalling_firm IS NOT NULL GROUP BY firm_key
    ) n USING (firm_key)
    LEFT JOIN (
        SELECT firm_key, state AS firm_state FROM (
            SELECT firm_key, state, row_number() OVER (PARTITION BY firm_key ORDER BY count(*) DESC, state) AS r
            FROM cleaned WHERE state IS NOT NULL GROUP BY firm_key, state
        ) WHERE r = 1
    ) s USING (firm_key)
),
silver_exposure AS (
    SELECT recall_number, NULL::VARCHAR AS state, 'unparsed' AS exposure_basis FROM cleaned WHERE len(states) = 0
    UNION ALL
    SELECT recall_number, unnest(states) AS state,
           CASE WHEN is_nationwide = 1 THEN 'nationwide' ELSE 'listed' END AS exposure_basis
    FROM cleaned WHERE len(states) > 0
),
firm_year AS (
    SELECT firm_key, initiated_year, CAST(count(*) AS BIGINT) AS recalls, CAST(sum(is_class_i) AS BIGINT) AS class_i,
           CAST(sum(days_to_report) AS BIGINT) AS lag_sum, count(days_to_report) AS lag_n
    FROM cleaned WHERE initiated_year IS NOT NULL GROUP BY firm_key, initiated_year
),
gold_firm_scorecard AS (
    SELECT f.firm_key, d.example_name, d.n_name_variants, d.firm_state, f.initiated_year, f.recalls, f.class_i,
        ((2 * 1000 * f.class_i + f.recalls) // (2 * f.recalls)) / 10.0 AS class_i_pct,
        CASE WHEN f.lag_n > 0 THEN sign(f.lag_sum) * ((2 * abs(f.lag_sum) * 10 + f.lag_n) // (2 * f.lag_n)) / 10.0
        END AS avg_days_to_report,
        CAST(sum(f.recalls) OVER w3 AS BIGINT) AS recalls_rolling_3yr,
        CAST(lag(f.recalls) OVER w AS BIGINT) AS prev_year_recalls,
        CASE
            WHEN sum(f.recalls) OVER w3 >= 12 AND 100 * f.class_i >= 40 * f.recalls THEN 'chronic_high_severity'
            WHEN sum(f.recalls) OVER w3 >= 12 THEN 'chronic'
            WHEN 100 * f.class_i >= 50 * f.recalls THEN 'acute_severe'
            ELSE 'watch'
        END AS firm_flag
    FROM firm_year f JOIN silver_firm d USING (firm_key)
    WINDOW w AS (PARTITION BY f.firm_key ORDER BY f.initiated_year),
           w3 AS (PARTITION BY f.firm_key ORDER BY f.initiated_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
bridge_dated AS (
    SELECT e.recall_number, e.state, e.exposure_basis, r.initiated_year, r.is_class_i, r.is_nationwide, p.pop_k
    FROM silver_exposure e
    JOIN cleaned r ON e.recall_number = r.recall_number
    JOIN state_population p ON e.state = p.state
    WHERE e.state IS NOT NULL AND r.initiated_year IS NOT NULL
),
gold_state_year AS (
    SELECT state, CAST(pop_k AS INT) AS pop_k, initiated_year, recall_exposures, class_i_exposures, listed_exposures,
        ((2 * 1000 * 1000 * recall_exposures + pop_k) // (2 * pop_k)) / 1000.0 AS exposures_per_million,
        ((2 * 1000 * 1000 * class_i_exposures + pop_k) // (2 * pop_k)) / 1000.0 AS class_i_per_million
    FROM (
        SELECT state, pop_k, initiated_year, CAST(count(*) AS BIGINT) AS recall_exposures,
               CAST(sum(is_class_i) AS BIGINT) AS class_i_exposures,
               CAST(count(*) FILTER (WHERE is_nationwide = 0) AS BIGINT) AS listed_exposures
        FROM bridge_dated GROUP BY state, pop_k, initiated_year
    )
),
hazard_month AS (
    SELECT coalesce(hazard_tag, 'unspecified') AS hazard_tag, initiated_year, initiated_month,
           CAST(count(*) AS BIGINT) AS recalls, CAST(sum(is_class_i) AS BIGINT) AS class_i,
           CAST(sum(days_to_classify) AS BIGINT) AS lag_sum, count(days_to_classify) AS lag_n
    FROM cleaned WHERE initiated_year IS NOT NULL AND initiated_month IS NOT NULL
    GROUP BY 1, 2, 3
),
gold_hazard_month AS (
    SELECT hazard_tag, initiated_year, initiated_month, recalls, class_i,
        CASE WHEN lag_n > 0 THEN sign(lag_sum) * ((2 * abs(lag_sum) * 10 + lag_n) // (2 * lag_n)) / 10.0
        END AS avg_days_to_classify,
        CAST(sum(class_i) OVER (PARTITION BY hazard_tag ORDER BY initiated_year, initiated_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS class_i_cumulative
    FROM hazard_month
),
quality_snapshot AS (
    SELECT
        (SELECT count(*) FROM cleaned) AS recalls,
        (SELECT count(*) FILTER (WHERE initiated_on IS NULL) FROM cleaned) AS missing_init_date,
        (SELECT count(*) FILTER (WHERE days_to_report IS NULL) FROM cleaned) AS missing_report_lag,
        (SELECT coalesce(sum(is_stale_ongoing), 0) FROM cleaned) AS stale_ongoing,
        (SELECT coalesce(sum(is_nationwide), 0) FROM cleaned) AS nationwide,
        (SELECT coalesce(sum(is_class_i), 0) FROM cleaned) AS class_i,
        (SELECT count(DISTINCT firm_key) FROM cleaned) AS distinct_firms,
        (SELECT count(*) FROM silver_exposure WHERE state IS NULL) AS unparsed_exposure,
        (SELECT avg(n_name_variants) FROM silver_firm) AS avg_name_variants
)
