"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding ``enforcement_raw``,
``state_population``, ``api_pages`` and ``landing_files`` as Parquet, and
returns a DataFrame. Jobs that build tables, or read one in several branches,
write them to the session's checkpoint folder first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as fx
from .. import rules
from ..operators import (aliases, backlog, bronze, bursts, changes, combinations, conform, dedupe, estimates, exposure, history,
                         labels, lots, marts, multisource, prediction, quality, reports, search, shifts, silver, triage)
from ..session import scratch_path, written
from ..sources import api, landing, records, tables
from . import refresh
from .warehouse import Warehouse


#: What the marts, the firm dimension, the bridge and the quality gates need of the cleaned recalls: no long texts.
_SHARED = ("ingest_seq", "recall_number", "firm_key", "recalling_firm_raw", "firm_state", "hazard_tag", "is_class_i",
           "is_stale_ongoing", "is_nationwide", "initiated_on", "days_to_report", "days_to_classify", "initiated_year",
           "initiated_month", "states")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.enforcement_raw(spark, folder)


def _dim(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_state(tables.state_population(spark, folder))


def _shared_base(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, deduped recalls written once to a table in the shared checkpoint folder.

    Used by jobs that read the cleaned recalls in several branches: the dedupe
    shuffle and the regular expressions then run once, lineage is cut, and
    only the short columns that such jobs use are read, shuffled and stored.
    """
    return written(silver.clean_recalls(_raw(spark, folder)).select(*_SHARED), "recall-base")


def _per_value(raw: DataFrame, column: str, name: str, expr) -> DataFrame:
    """One row per distinct value of a raw column with the expression applied.

    Distinct first (partial aggregation), so each expression runs once per value.
    """
    return raw.select(column).distinct().select(column, expr(F.col(column)).alias(name))


# ---------------------------------------------------------------- column rules

def normalize_firm_key(spark: SparkSession, folder: str) -> DataFrame:
    """Firm key of every distinct printed firm name."""
    return _per_value(_raw(spark, folder), "recalling_firm", "firm_key", fx.firm_key)


def tag_hazard(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard tag of every distinct recall reason."""
    return _per_value(_raw(spark, folder), "reason_for_recall", "hazard_tag", fx.hazard_tag)


def flag_nationwide(spark: SparkSession, folder: str) -> DataFrame:
    """Nationwide flag of every distinct distribution text."""
    return _per_value(_raw(spark, folder), "distribution_pattern", "is_nationwide", fx.is_nationwide)


def extract_states(spark: SparkSession, folder: str) -> DataFrame:
    """Exposed state codes of every distinct distribution text."""
    return _per_value(_raw(spark, folder), "distribution_pattern", "states", fx.exposed_states)


def extract_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """First number of every distinct free-text quantity."""
    return _per_value(_raw(spark, folder), "product_quantity", "qty_cases", fx.quantity)


def parse_gated_date(spark: SparkSession, folder: str) -> DataFrame:
    """The four dates of every raw record, parsed and gated, not yet repaired."""
    return _raw(spark, folder).select(
        "ingest_seq",
        fx.gated_date("recall_initiation_date").alias("initiation_date"),
        fx.gated_date("report_date").alias("report_date"),
        fx.gated_date("center_classification_date").alias("classification_date"),
        fx.gated_date("termination_date").alias("termination_date"),
    )


def _repaired(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder).select(
        "ingest_seq", "recall_initiation_date", "report_date", "center_classification_date", "termination_date")
    return silver.parsed_dates(raw)


def repair_inverted_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Initiation and report dates of every raw record, swapped when inverted."""
    return _repaired(spark, folder).select("ingest_seq", "initiated_on", "reported_on", "swapped")


def process_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Days to report and to classify of every raw record, after date repair."""
    return _repaired(spark, folder).select(
        "ingest_seq",
        fx.days_between("initiated_on", "reported_on").alias("days_to_report"),
        fx.days_between("reported_on", "classified_on").alias("days_to_classify"),
    )


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Initiation year and month of every raw record, after date repair."""
    return _repaired(spark, folder).select(
        "ingest_seq", F.year("initiated_on").alias("initiated_year"), F.month("initiated_on").alias("initiated_month"))


def format_iso_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The four repaired dates of every raw record as YYYY-MM-DD text."""
    return _repaired(spark, folder).select(
        "ingest_seq", *[fx.iso_text(c).alias(c) for c in ("initiated_on", "reported_on", "classified_on",
                                                             "terminated_on")])


def classify_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity rank and Class I flag of every raw record."""
    return _raw(spark, folder).select(
        "ingest_seq", "classification", fx.class_rank("classification").alias("class_rank"),
        fx.is_class_i("classification").alias("is_class_i"))


def flag_stale_ongoing(spark: SparkSession, folder: str) -> DataFrame:
    """Stale-ongoing flag of every raw record."""
    raw = _raw(spark, folder)
    return raw.select("ingest_seq", fx.is_stale_ongoing("status", fx.gated_date("termination_date"))
                      .alias("is_stale_ongoing"))


# ---------------------------------------------------------------- raw record steps

def drop_private_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records without their private helper columns."""
    return conform.drop_private_columns(_raw(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records conformed to the expected column set."""
    conformed = conform.conform_schema(conform.drop_private_columns(_raw(spark, folder)))
    return conformed.select("ingest_seq", *rules.EXPECTED_FIELDS)


def dedupe_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Per recall number: the surviving record's ingest_seq and the number of copies."""
    return dedupe.dedupe_summary(_raw(spark, folder))


# ---------------------------------------------------------------- silver

def silver_recall(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned recall table, written."""
    return written(silver.silver_recall(silver.clean_recalls(_raw(spark, folder))), "silver_recall")


def silver_firm(spark: SparkSession, folder: str) -> DataFrame:
    """The firm dimension, written."""
    return written(silver.silver_firm(_shared_base(spark, folder)), "silver_firm")


def silver_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """The recall-to-state bridge, written."""
    return written(silver.silver_exposure(silver.clean_recalls(_raw(spark, folder))), "silver_exposure")


def filter_mart_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned recalls with a usable initiation date."""
    recalls = silver.silver_recall(silver.clean_recalls(_raw(spark, folder)))
    return marts.mart_eligible(recalls).select(
        "recall_number", "firm_key", "hazard_tag", "initiated_year", "initiated_month", "is_class_i")


# ---------------------------------------------------------------- firm scorecard

def agg_firm_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dated recalls per firm and year."""
    return marts.agg_firm_year(silver.clean_recalls(_raw(spark, folder)))


def rolling_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls over each firm's current and two preceding active years."""
    counts = marts.firm_year_counts(silver.clean_recalls(_raw(spark, folder)))
    return marts.with_rolling_recalls(counts).select("firm_key", "initiated_year", "recalls",
                                                     "recalls_rolling_3yr")


def previous_year_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls of each firm's previous active year."""
    counts = marts.firm_year_counts(silver.clean_recalls(_raw(spark, folder)))
    return marts.with_previous_year_recalls(counts).select("firm_key", "initiated_year", "prev_year_recalls")


def firm_calendar_rolling_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls over each firm's true three-calendar-year window."""
    counts = marts.firm_year_counts(silver.clean_recalls(_raw(spark, folder)))
    return marts.with_calendar_rolling_recalls(counts).select("firm_key", "initiated_year", "recalls",
                                                              "recalls_3_calendar_years")


def join_firm_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Firm-year counts with the firm dimension's attributes."""
    base = _shared_base(spark, folder)
    counts = marts.firm_year_counts(base)
    return marts.join_firm_attributes(counts, silver.silver_firm(base)).select(
        "firm_key", "initiated_year", "recalls", "example_name", "n_name_variants", "firm_state")


def _scorecard(spark: SparkSession, folder: str) -> DataFrame:
    base = _shared_base(spark, folder)
    return marts.gold_firm_scorecard(base, silver.silver_firm(base))


def gold_firm_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The firm scorecard mart, written."""
    return written(_scorecard(spark, folder), "gold_firm_scorecard")


def firm_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The flag of every firm-year."""
    return _scorecard(spark, folder).select("firm_key", "initiated_year", "firm_flag")


def firm_scorecard_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The compact published scorecard."""
    return marts.firm_scorecard_compact(_scorecard(spark, folder))


def latest_row_per_firm(spark: SparkSession, folder: str) -> DataFrame:
    """Each firm's most recent scorecard row."""
    return marts.latest_row_per_firm(_scorecard(spark, folder)).select(
        "firm_key", "initiated_year", "recalls", "recalls_rolling_3yr", "firm_flag")


def firm_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Each firm's latest scorecard row, ranked for attention."""
    return reports.firm_watchlist(_scorecard(spark, folder))


def sorted_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist positions."""
    return reports.sorted_watchlist(reports.firm_watchlist(_scorecard(spark, folder)))


def sorted_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard positions: newest year first, then rolling count."""
    return reports.sorted_scorecard(_scorecard(spark, folder))


def top_firms(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    """The first n watchlist firms."""
    return reports.top_firms_from_scorecard(_scorecard(spark, folder), n)


# ---------------------------------------------------------------- state-year

def join_exposure_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows with their recall's attributes."""
    return marts.exposure_with_recall(silver.clean_recalls(_raw(spark, folder)))


def join_state_population(spark: SparkSession, folder: str) -> DataFrame:
    """Dated bridge rows with state population."""
    joined = marts.exposure_with_recall(silver.clean_recalls(_raw(spark, folder)))
    return marts.join_state_population(joined, _dim(spark, folder)).select(
        "recall_number", "state", "initiated_year", "pop_k")


def agg_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure counts per state, population and year."""
    return marts.agg_state_year(silver.clean_recalls(_raw(spark, folder)), _dim(spark, folder))


def _state_year(spark: SparkSession, folder: str) -> DataFrame:
    return marts.gold_state_year(silver.clean_recalls(_raw(spark, folder)), _dim(spark, folder))


def gold_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """The state-year exposure mart, written."""
    return written(_state_year(spark, folder), "gold_state_year")


def rounded_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-million rates of every state-year."""
    return _state_year(spark, folder).select("state", "initiated_year", "exposures_per_million",
                                             "class_i_per_million")


def state_year_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The compact published state-year mart."""
    return marts.state_year_compact(_state_year(spark, folder))


def state_year_listed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita rates from listed exposures only."""
    return marts.state_year_listed_rates(silver.clean_recalls(_raw(spark, folder)), _dim(spark, folder))


def sorted_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """State-year positions."""
    return reports.sorted_state_year(_state_year(spark, folder))


def latest_year_slice(spark: SparkSession, folder: str) -> DataFrame:
    """State-year rows of the latest year."""
    return reports.latest_year_slice(gold_state_year(spark, folder))


def top_state_burden(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """The latest year's states with the highest Class I rate."""
    return reports.top_state_burden(gold_state_year(spark, folder), n)


def dim_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state dimension, written as a table."""
    return written(_dim(spark, folder), "dim_state")


# ---------------------------------------------------------------- hazard-month

def _hazard_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.gold_hazard_month(silver.clean_recalls(_raw(spark, folder)))


def agg_hazard_month(spark: SparkSession, folder: str) -> DataFrame:
    """Dated recalls per hazard tag, year and month."""
    return marts.agg_hazard_month(silver.clean_recalls(_raw(spark, folder)))


def gold_hazard_month(spark: SparkSession, folder: str) -> DataFrame:
    """The hazard-month mart, written."""
    return written(_hazard_month(spark, folder), "gold_hazard_month")


def cumulative_class_i(spark: SparkSession, folder: str) -> DataFrame:
    """Running Class I totals per hazard tag."""
    return _hazard_month(spark, folder).select("hazard_tag", "initiated_year", "initiated_month", "class_i",
                                               "class_i_cumulative")


def hazard_month_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The compact published hazard-month mart."""
    return marts.hazard_month_compact(_hazard_month(spark, folder))


def month_period(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard-month rows with their first-of-month period."""
    return reports.month_period(_hazard_month(spark, folder))


def sorted_hazard_month(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard-month positions."""
    return reports.sorted_hazard_month(_hazard_month(spark, folder))


def hazard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls per hazard tag."""
    return reports.hazard_totals(_hazard_month(spark, folder))


def hazard_mean_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean monthly classification lag per tag."""
    return reports.hazard_mean_lag(_hazard_month(spark, folder))


def semi_join_top_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard-month rows of the six busiest tags."""
    return reports.semi_join_top_hazards(gold_hazard_month(spark, folder))


def top_hazard_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of the six busiest tags."""
    return reports.top_hazard_trend(gold_hazard_month(spark, folder))


def top_classification_lag(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tags with the slowest classification."""
    return reports.top_classification_lag(_hazard_month(spark, folder))


def state_exposure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly exposures per state with the change from its previous active year."""
    return reports.state_exposure_trend(_state_year(spark, folder))


def firm_hazard_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls per firm and hazard tag, with the firm's share of each tag and its flag."""
    base = _shared_base(spark, folder)
    return reports.firm_hazard_profile(base, marts.gold_firm_scorecard(base, silver.silver_firm(base)))


def hazard_year_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Each hazard's share of the year's recalls and its change from the year before."""
    return reports.hazard_year_shift(_hazard_month(spark, folder))


# ---------------------------------------------------------------- events, versions and aliases

def recall_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls, severity and reach of each recall event."""
    return reports.recall_event_summary(silver.clean_recalls(_raw(spark, folder)))


def recall_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of each recall's status and classification over all landed records, written."""
    return written(history.recall_version_history(_raw(spark, folder)), "recall_version_history")


def firm_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Firm keys grouped with those that probably name the same firm."""
    return aliases.firm_alias_groups(silver.clean_recalls(_raw(spark, folder)))


def firm_recall_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each firm's recalls grouped into bursts without a quiet time of more than 90 days."""
    return bursts.firm_recall_bursts(silver.clean_recalls(_raw(spark, folder)))


def repeated_lot_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls of lots that the same firm had already recalled."""
    return lots.repeated_lot_recalls(silver.clean_recalls(_raw(spark, folder), also=["code_info"]))


def watchlist_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Firms that joined or left the watchlist or changed their flag, at the end of each year."""
    return changes.watchlist_changes(_raw(spark, folder))


#: What people who answer for food safety ask for most.
SEARCHES = {1: "listeria soft ripened cheese", 2: "undeclared milk chocolate", 3: "metal baby food", 4: "glass fragments",
            5: "salmonella peanut butter"}


def recall_text_search(spark: SparkSession, folder: str, queries: Mapping[int, str] = SEARCHES) -> DataFrame:
    """The ten best matching recalls for each query, from a word index that is written first."""
    recalls = silver.clean_recalls(_raw(spark, folder)).where(F.col("recall_number").isNotNull())
    path = scratch_path(spark, "recall-index")
    text = F.concat(F.coalesce("reason_for_recall", F.lit("")), F.lit(" "), F.coalesce("product_description", F.lit("")))
    search.build_index(recalls, text, "recall_number", path)
    return search.search(spark, path, queries).withColumnRenamed("key", "recall_number")


# ---------------------------------------------------------------- months, totals and outlook

def hazard_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The months in which a hazard's number of recalls shifted lastingly."""
    return shifts.hazard_change_points(gold_hazard_month(spark, folder))


def hazard_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Hazards that recalls name together, and how much more often than by chance."""
    return combinations.hazard_combinations(silver.clean_recalls(_raw(spark, folder)))


def exposure_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls and exposures by state, year and hazard, with all subtotals."""
    return exposure.exposure_totals(silver.clean_recalls(_raw(spark, folder)))


def distinct_firms_any_span(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls and estimated firms in spans of 3, 12 and 36 months, from one stored summary per month."""
    months = written(estimates.monthly_firm_sketches(silver.clean_recalls(_raw(spark, folder))), "firm-sketches")
    return estimates.distinct_firms_any_span(months)


def open_recall_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls opened, closed and still open at the end of each month."""
    return backlog.open_recall_backlog(_raw(spark, folder))


def recall_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls per hazard and month, known ones and those to expect once late records have landed."""
    raw = _raw(spark, folder)
    return backlog.recall_nowcast(silver.clean_recalls(raw, also=["landed_at"]), raw)


def class_i_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """How likely recalls without a class are Class I; the model and its quality on held-out recalls are written first."""
    recalls = written(silver.clean_recalls(_raw(spark, folder)).select(
        "recall_number", "event_id", "class_rank", "is_class_i", *prediction.TEXTS), "classified-recalls")
    return prediction.class_i_prediction(recalls, prediction.train(recalls, scratch_path(spark, "class-model")))


# ---------------------------------------------------------------- quality

def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    base = _shared_base(spark, folder)
    return quality.quality_snapshot(base, silver.silver_exposure(base), silver.silver_firm(base))


def quality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row quality snapshot."""
    return _snapshot(spark, folder)


def scalar_subquery_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unparsed bridge rows and mean name variants."""
    base = _shared_base(spark, folder)
    return quality.scalar_subquery_metrics(silver.silver_exposure(base), silver.silver_firm(base))


def quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    """The five advisory gates."""
    return quality.quality_gates(_snapshot(spark, folder))


def quality_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """PASS/FAIL per gate and the overall verdict."""
    return quality.quality_verdict(_snapshot(spark, folder))


def _gate(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return quality.single_gate(_snapshot(spark, folder), name)
    job.__name__ = name
    job.__doc__ = f"The {name} gate."
    return job


pct_missing_init_date = _gate("pct_missing_init_date")
pct_stale_ongoing = _gate("pct_stale_ongoing")
pct_unparsed_exposure = _gate("pct_unparsed_exposure")
avg_name_variants = _gate("avg_name_variants")
class_i_share = _gate("class_i_share")


def headline(spark: SparkSession, folder: str) -> DataFrame:
    """One-row run summary."""
    base = _shared_base(spark, folder)
    firms = silver.silver_firm(base)
    snap = quality.quality_snapshot(base, silver.silver_exposure(base), firms)
    scorecard = marts.gold_firm_scorecard(base, firms)
    state_year = marts.gold_state_year(base, _dim(spark, folder))
    return reports.headline(snap, reports.top_firms_from_scorecard(scorecard, 1),
                            reports.top_state_burden(state_year, 1))


# ---------------------------------------------------------------- label agreement and estimates

def firm_key_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How firm keys collapse name variants, per canonical-firm label."""
    return labels.firm_key_label_agreement(_raw(spark, folder))


def nationwide_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Derived nationwide flag against the nationwide label."""
    return labels.nationwide_label_agreement(_raw(spark, folder))


def hazard_family_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Derived hazard tag against the hazard-family label."""
    return labels.hazard_family_agreement(_raw(spark, folder))


def approx_distinct_firms_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct firms per initiation year."""
    return estimates.approx_distinct_firms_by_year(silver.clean_recalls(_raw(spark, folder)))


def approx_report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th-percentile report lag per hazard tag."""
    return estimates.approx_report_lag_quantiles(silver.clean_recalls(_raw(spark, folder)))


# ---------------------------------------------------------------- API pages and landing

def _parsed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The API pages, parsed once and written, as their records and their problems are read apart."""
    return written(api.parsed_pages(tables.api_pages(spark, folder)), "api-pages")


def scan_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per record of every usable API page; unusable pages go to a quarantine table."""
    pages = _parsed_pages(spark, folder)
    written(api.api_page_validation(pages), "api-quarantine")
    return api.scan_api_pages(pages)


def api_page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """API pages that cannot be used, with the reason."""
    return api.api_page_validation(api.parsed_pages(tables.api_pages(spark, folder)))


def flatten_columns(spark: SparkSession, folder: str) -> DataFrame:
    """API records flattened to leaf-named columns."""
    return api.scan_api_pages(api.parsed_pages(tables.api_pages(spark, folder))).select(
        "page_id", "position", "recall_number", "recalling_firm", "state", "fei_number")


def fetched_recall_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each fetched API record is news to the warehouse, and what was known of its firm; unusable pages go to a quarantine table."""
    pages = _parsed_pages(spark, folder)
    written(api.api_page_validation(pages), "api-quarantine")
    return triage.fetched_recall_triage(api.scan_api_pages(pages).join(pages.select("page_id", "fetched_at"), "page_id"), _raw(spark, folder))


def landing_source_select(spark: SparkSession, folder: str, explicit_path: str | None = None) -> DataFrame:
    """The landed file a run loads when none is named."""
    return landing.landing_source_select(tables.landing_files(spark, folder), explicit_path)


def multi_source_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned recall set over landed file records and API records."""
    return multisource.multi_source_recalls(_raw(spark, folder), api.scan_api_pages(api.parsed_pages(tables.api_pages(spark, folder))))


# ---------------------------------------------------------------- written tables

def bronze_enforcement(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record as recall number plus JSON payload, written as the bronze table."""
    return written(bronze.bronze_enforcement(_raw(spark, folder)), "bronze_enforcement")


def sink_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records written as JSON Lines for replay, read back as text fields."""
    target = scratch_path(spark, "raw-json")
    records.sink_raw_json(_raw(spark, folder), target)
    return records.replay_raw_json(spark, target)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three silver tables from one deduped recall set; report their row counts."""
    recalls = written(silver.stored_recalls(silver.clean_recalls(_raw(spark, folder))), "silver_recall")
    outputs = {"recalls": recalls, "firms": written(silver.silver_firm(recalls), "silver_firm"),
               "exposure_rows": written(silver.silver_exposure(recalls), "silver_exposure")}
    counts = [df.select(*[F.lit(int(n == name)).cast("long").alias(n) for n in outputs]) for name, df in outputs.items()]
    stacked = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return stacked.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in outputs])


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.rebuild(_raw(spark, folder), tables.state_population(spark, folder))
    return wh


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all eight warehouse tables; row count per table."""
    return _warehouse(spark, folder).row_counts()


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the stored silver recall and bronze tables after a rebuild."""
    return _warehouse(spark, folder).load_counts()


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, then export the five reports as ordered CSV; data lines per report."""
    wh = _warehouse(spark, folder)
    return wh.export_reports(scratch_path(spark, "reports"))


def warehouse_sql(spark: SparkSession, folder: str,
                  query: str = ("SELECT r.hazard_tag, r.initiated_year, count(*) AS recalls, "
                                "sum(r.is_class_i) AS class_i, count(DISTINCT r.firm_key) AS firms "
                                "FROM silver_recall r WHERE r.initiated_year IS NOT NULL "
                                "GROUP BY r.hazard_tag, r.initiated_year")) -> DataFrame:
    """Rebuild, then run an ad-hoc SQL query over the warehouse views."""
    return _warehouse(spark, folder).sql(query)


def recall_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The full refresh over all raw records; one summary row."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return refresh.run_refresh(wh, _raw(spark, folder), tables.state_population(spark, folder), scratch_path(
        spark, "reports")).select("silver_recalls", "bronze_rows", "quality_passed", "top_firm", "worst_state")
