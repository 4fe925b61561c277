"""Gold marts: firm scorecard, state-year exposure rates and hazard-month trends.

Every mart aggregates before it windows or joins, so the windows run over
compact firm-year or tag-month rows (at most one per active year or month of a
key) rather than over records, and a hot firm costs at most one row per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as fx
from .. import rules
from .silver import silver_exposure


# ---------------------------------------------------------------- eligibility

def mart_eligible(recalls: DataFrame) -> DataFrame:
    """Recalls that can enter the marts: those with a usable initiation date."""
    return recalls.where(F.col("initiated_year").isNotNull())


# ---------------------------------------------------------------- firm scorecard

def firm_year_counts(recalls: DataFrame) -> DataFrame:
    """Per (firm_key, initiated_year): recalls, class_i, and the sum and count of non-null report lags."""
    return (
        mart_eligible(recalls)
        .groupBy("firm_key", "initiated_year")
        .agg(
            F.count(F.lit(1)).alias("recalls"),
            F.sum("is_class_i").cast("long").alias("class_i"),
            F.sum("days_to_report").cast("long").alias("_lag_sum"),
            F.count("days_to_report").alias("_lag_n"),
        )
    )


def agg_firm_year(recalls: DataFrame) -> DataFrame:
    """Per firm and year: recalls, Class I count and the unrounded mean report lag."""
    return firm_year_counts(recalls).select(
        "firm_key", "initiated_year", "recalls", "class_i",
        (F.col("_lag_sum") / F.col("_lag_n")).alias("avg_days_to_report"),
    )


def _firm_years() -> Window:
    return Window.partitionBy("firm_key").orderBy("initiated_year")


def with_rolling_recalls(firm_years: DataFrame) -> DataFrame:
    """Add recalls_rolling_3yr: this row's and the firm's two preceding active years' recalls.

    The frame counts rows, not calendar years, so a gap year is skipped over.
    """
    return firm_years.withColumn(
        "recalls_rolling_3yr", F.sum("recalls").over(_firm_years().rowsBetween(-2, 0)).cast("long"))


def with_previous_year_recalls(firm_years: DataFrame) -> DataFrame:
    """Add prev_year_recalls: recalls of the firm's previous active year, null for its first."""
    return firm_years.withColumn("prev_year_recalls", F.lag("recalls").over(_firm_years()).cast("long"))


def with_calendar_rolling_recalls(firm_years: DataFrame) -> DataFrame:
    """Add recalls_3_calendar_years: the firm's recalls in years y-2..y, absent years counting 0."""
    w = _firm_years().rangeBetween(-2, 0)
    return firm_years.withColumn("recalls_3_calendar_years", F.sum("recalls").over(w).cast("long"))


def firm_flag(rolling: str = "recalls_rolling_3yr", class_i: str = "class_i", recalls: str = "recalls") -> Column:
    """Recurrence and severity label, first that applies; the Class I share is compared exactly."""
    r, ci, n = F.col(rolling), F.col(class_i), F.col(recalls)
    chronic = r >= rules.CHRONIC_ROLLING_RECALLS
    return (
        F.when(chronic & (ci * 100 >= n * rules.CHRONIC_CLASS_I_PCT), F.lit(rules.FLAG_PRIORITY[0]))
        .when(chronic, F.lit(rules.FLAG_PRIORITY[1]))
        .when(ci * 100 >= n * rules.ACUTE_CLASS_I_PCT, F.lit(rules.FLAG_PRIORITY[2]))
        .otherwise(F.lit(rules.FLAG_PRIORITY[3]))
    )


def join_firm_attributes(firm_years: DataFrame, firms: DataFrame) -> DataFrame:
    """Attach example_name, n_name_variants and firm_state from the firm dimension (many to one).

    Both sides are keyed by firm_key; after the windows the firm-year side is
    already hash-partitioned on it, so only the dimension is shuffled.
    """
    return firm_years.join(firms.select("firm_key", "example_name", "n_name_variants", "firm_state"), "firm_key")


SCORECARD_COLUMNS: tuple[str, ...] = (
    "firm_key", "example_name", "n_name_variants", "firm_state", "initiated_year", "recalls",
    "class_i", "class_i_pct", "avg_days_to_report", "recalls_rolling_3yr", "prev_year_recalls", "firm_flag",
)


def gold_firm_scorecard(recalls: DataFrame, firms: DataFrame) -> DataFrame:
    """Every firm in every year it had recalls: counts, rates, rolling and previous counts, flag."""
    counts = firm_year_counts(recalls)
    windowed = with_previous_year_recalls(with_rolling_recalls(counts))
    scored = windowed.withColumns({
        "class_i_pct": fx.rounded_ratio("class_i", "recalls", 1, scale=100),
        "avg_days_to_report": fx.rounded_ratio("_lag_sum", "_lag_n", 1),
        "firm_flag": firm_flag(),
    })
    return join_firm_attributes(scored, firms).select(*SCORECARD_COLUMNS)


def firm_scorecard_compact(scorecard: DataFrame) -> DataFrame:
    """The published compact scorecard: without firm_state, avg_days_to_report and prev_year_recalls."""
    return scorecard.select("firm_key", "example_name", "n_name_variants", "initiated_year", "recalls",
                            "class_i", "class_i_pct", "recalls_rolling_3yr", "firm_flag")


def latest_row_per_firm(scorecard: DataFrame) -> DataFrame:
    """Each firm's scorecard row of its most recent active year, however old.

    (firm_key, initiated_year) is unique, so row_number = 1 picks exactly the
    maximum year; Spark reduces each firm to one row per map task before the shuffle.
    """
    w = Window.partitionBy("firm_key").orderBy(F.col("initiated_year").desc())
    return scorecard.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def flag_priority(flag: str = "firm_flag") -> Column:
    """0..3 for chronic_high_severity, chronic, acute_severe and anything else."""
    c = F.col(flag)
    expr = F.when(c == rules.FLAG_PRIORITY[0], F.lit(0))
    for i, name in enumerate(rules.FLAG_PRIORITY[1:-1], start=1):
        expr = expr.when(c == name, F.lit(i))
    return expr.otherwise(F.lit(len(rules.FLAG_PRIORITY) - 1))


def watchlist_order() -> list[Column]:
    """Flag priority, then rolling count descending, then firm_key in binary order."""
    return [flag_priority(), F.col("recalls_rolling_3yr").desc(), F.col("firm_key").asc()]


# ---------------------------------------------------------------- state-year exposure

def dim_state(population: DataFrame) -> DataFrame:
    """State dimension: state code and population in thousands."""
    return population.select("state", F.col("pop_k").cast("int").alias("pop_k"))


def _bounded_dim(dim: DataFrame) -> DataFrame:
    """The dimension restricted to the 52 codes any exposure can carry.

    The restriction changes no join result (the bridge only holds these codes)
    and proves the broadcast side is at most 52 rows.
    """
    return F.broadcast(dim.where(F.col("state").isin(*rules.STATE_CODES)).select("state", "pop_k"))


def join_exposure_recall(exposure: DataFrame, recalls: DataFrame) -> DataFrame:
    """Bridge rows with their recall's initiated_year, is_class_i and is_nationwide (inner join;
    null recall numbers drop out)."""
    attrs = recalls.select("recall_number", "initiated_year", "is_class_i", "is_nationwide")
    return exposure.join(attrs, "recall_number")


def exposure_with_recall(base: DataFrame) -> DataFrame:
    """The same rows straight from the cleaned recalls: the attributes go along as their states become rows."""
    numbered = base.where(F.col("recall_number").isNotNull())
    return silver_exposure(numbered, "initiated_year", "is_class_i", "is_nationwide")


def join_state_population(joined: DataFrame, dim: DataFrame) -> DataFrame:
    """Dated, non-null-state bridge rows with the state's population (inner join on state)."""
    dated = joined.where(F.col("state").isNotNull() & F.col("initiated_year").isNotNull())
    return dated.join(_bounded_dim(dim), "state")


def agg_state_year_from_bridge(with_pop: DataFrame) -> DataFrame:
    """State-year counts from joined bridge rows: the direct, row-per-exposure form."""
    return with_pop.groupBy("state", "pop_k", "initiated_year").agg(
        F.count(F.lit(1)).alias("recall_exposures"),
        F.sum("is_class_i").cast("long").alias("class_i_exposures"),
        F.count_if(F.col("is_nationwide") == 0).alias("listed_exposures"),
    )


_NATIONWIDE_TOKEN = "*"  # stands for all 52 states until after aggregation; never a state code


def agg_state_year(base: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (state, pop_k, year): all, Class I and listed-only exposures.

    Equal to joining the bridge with silver_recall and the dimension, but the 52
    rows of a nationwide recall are never materialised per recall: in one pass,
    a listed recall yields one token per state it names and a nationwide recall
    a single marker token; tokens are counted per year (partial aggregation on
    every task), and only the few marker totals are then spread over the 52
    states.
    """
    dated = base.where(F.col("recall_number").isNotNull() & F.col("initiated_year").isNotNull())
    nationwide = F.col("is_nationwide") == 1
    tokens = F.when(nationwide, F.array(F.lit(_NATIONWIDE_TOKEN))).otherwise(F.col("states"))
    per_token = (
        dated.select("initiated_year", "is_class_i", nationwide.alias("_nw"), F.explode(tokens).alias("_token"))
        .groupBy("_token", "initiated_year", "_nw")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_class_i").cast("long").alias("ci"))
    )
    spread = F.when(F.col("_token") == _NATIONWIDE_TOKEN, fx.all_states()).otherwise(F.array("_token"))
    return (
        per_token.select(F.explode(spread).alias("state"), "initiated_year", "n", "ci",
                         F.when(F.col("_nw"), F.lit(0)).otherwise(F.col("n")).alias("listed"))
        .groupBy("state", "initiated_year")
        .agg(F.sum("n").cast("long").alias("recall_exposures"),
             F.sum("ci").cast("long").alias("class_i_exposures"),
             F.sum("listed").cast("long").alias("listed_exposures"))
        .join(_bounded_dim(dim), "state")
        .select("state", "pop_k", "initiated_year", "recall_exposures", "class_i_exposures", "listed_exposures")
    )


def with_state_rates(counts: DataFrame) -> DataFrame:
    """Per-million rates, 1000 * count / pop_k to 3 places, ties away from zero."""
    return counts.withColumns({
        "exposures_per_million": fx.rounded_ratio("recall_exposures", "pop_k", 3, scale=1000),
        "class_i_per_million": fx.rounded_ratio("class_i_exposures", "pop_k", 3, scale=1000),
    })


STATE_YEAR_COLUMNS: tuple[str, ...] = (
    "state", "pop_k", "initiated_year", "recall_exposures", "class_i_exposures", "listed_exposures",
    "exposures_per_million", "class_i_per_million",
)


def gold_state_year(base: DataFrame, dim: DataFrame) -> DataFrame:
    """Exposures per state and year, nationwide recalls included, with per-million rates."""
    return with_state_rates(agg_state_year(base, dim)).select(*STATE_YEAR_COLUMNS)


def state_year_compact(state_year: DataFrame) -> DataFrame:
    """The published compact state-year mart: without listed_exposures and class_i_per_million."""
    return state_year.select("state", "pop_k", "initiated_year", "recall_exposures", "class_i_exposures",
                             "exposures_per_million")


def state_year_listed_rates(base: DataFrame, dim: DataFrame) -> DataFrame:
    """Per-capita rates from listed exposures only, without the nationwide expansion."""
    counts = (
        base.where(F.col("recall_number").isNotNull() & F.col("initiated_year").isNotNull()
                   & (F.col("is_nationwide") == 0))
        .select("initiated_year", "is_class_i", F.explode("states").alias("state"))
        .groupBy("state", "initiated_year")
        .agg(F.count(F.lit(1)).alias("listed_exposures"), F.sum("is_class_i").cast("long").alias("listed_class_i"))
        .join(_bounded_dim(dim), "state")
    )
    return counts.select(
        "state", "initiated_year", "pop_k", "listed_exposures", "listed_class_i",
        fx.rounded_ratio("listed_exposures", "pop_k", 3, scale=1000).alias("listed_per_million"),
        fx.rounded_ratio("listed_class_i", "pop_k", 3, scale=1000).alias("listed_class_i_per_million"),
    )


# ---------------------------------------------------------------- hazard-month trends

def hazard_month_counts(recalls: DataFrame) -> DataFrame:
    """Per (hazard_tag, year, month): recalls, class_i and the sum and count of non-null classification lags."""
    return (
        recalls.where(F.col("initiated_year").isNotNull() & F.col("initiated_month").isNotNull())
        .groupBy(F.coalesce("hazard_tag", F.lit(rules.HAZARD_NO_REASON)).alias("hazard_tag"),
                 "initiated_year", "initiated_month")
        .agg(
            F.count(F.lit(1)).alias("recalls"),
            F.sum("is_class_i").cast("long").alias("class_i"),
            F.sum("days_to_classify").cast("long").alias("_lag_sum"),
            F.count("days_to_classify").alias("_lag_n"),
        )
    )


def agg_hazard_month(recalls: DataFrame) -> DataFrame:
    """Per tag, year and month: recalls, Class I count and the unrounded mean classification lag."""
    return hazard_month_counts(recalls).select(
        "hazard_tag", "initiated_year", "initiated_month", "recalls", "class_i",
        (F.col("_lag_sum") / F.col("_lag_n")).alias("avg_days_to_classify"),
    )


def with_cumulative_class_i(months: DataFrame) -> DataFrame:
    """Add class_i_cumulative: running Class I total per tag in (year, month) order, never reset."""
    w = (Window.partitionBy("hazard_tag").orderBy("initiated_year", "initiated_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("class_i_cumulative", F.sum("class_i").over(w).cast("long"))


HAZARD_MONTH_COLUMNS: tuple[str, ...] = (
    "hazard_tag", "initiated_year", "initiated_month", "recalls", "class_i", "avg_days_to_classify",
    "class_i_cumulative",
)


def gold_hazard_month_from_counts(counts: DataFrame) -> DataFrame:
    """The hazard-month mart from (tag, year, month) sums and counts."""
    rated = counts.withColumn("avg_days_to_classify", fx.rounded_ratio("_lag_sum", "_lag_n", 1))
    return with_cumulative_class_i(rated).select(*HAZARD_MONTH_COLUMNS)


def gold_hazard_month(recalls: DataFrame) -> DataFrame:
    """Recalls per hazard tag and initiation month with Class I counts, mean lag and running Class I total."""
    return gold_hazard_month_from_counts(hazard_month_counts(recalls))


def hazard_month_compact(hazard_month: DataFrame) -> DataFrame:
    """The published compact hazard-month mart: without avg_days_to_classify."""
    return hazard_month.select("hazard_tag", "initiated_year", "initiated_month", "recalls", "class_i",
                               "class_i_cumulative")

