"""Ranked report views over the marts: sorted tables, top-k lists and the run headline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as fx
from .. import rules
from .marts import latest_row_per_firm, watchlist_order
from .ranking import with_positions

# ---------------------------------------------------------------- sorted marts


def scorecard_order() -> list[Column]:
    """Newest year first, then rolling count descending, then firm_key in binary order."""
    return [F.col("initiated_year").desc(), F.col("recalls_rolling_3yr").desc(), F.col("firm_key").asc()]


def state_year_order() -> list[Column]:
    """Year ascending, Class I per million descending, then state."""
    return [F.col("initiated_year").asc(), F.col("class_i_per_million").desc(), F.col("state").asc()]


def hazard_month_order() -> list[Column]:
    """Chronological, then hazard_tag."""
    return [F.col("initiated_year").asc(), F.col("initiated_month").asc(), F.col("hazard_tag").asc()]


def sorted_scorecard(scorecard: DataFrame, checkpoint: bool = True) -> DataFrame:
    """The full scorecard with its 1-based position in scorecard order."""
    ranked = with_positions(scorecard, scorecard_order(), "pos", checkpoint=checkpoint)
    return ranked.select("pos", "firm_key", "initiated_year", "recalls_rolling_3yr", "firm_flag")


def firm_watchlist(scorecard: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Each firm's latest scorecard row, however old, with watch_rank in watchlist order."""
    latest = latest_row_per_firm(scorecard)
    return with_positions(latest, watchlist_order(), "watch_rank", checkpoint=checkpoint)


def sorted_watchlist(watchlist: DataFrame) -> DataFrame:
    """Watchlist positions: flag priority, then rolling count, then firm_key."""
    return watchlist.select(F.col("watch_rank").alias("pos"), "firm_key", "firm_flag", "recalls_rolling_3yr")


def sorted_state_year(state_year: DataFrame) -> DataFrame:
    """State-year rows with their position in year, Class I rate (highest first), state order.

    The mart has at most 52 rows per initiation year (41 gated years), so a
    single ordered window over it is bounded whatever the record count.
    """
    w = Window.orderBy(*state_year_order())
    return state_year.select(F.row_number().over(w).alias("pos"), "state", "initiated_year", "class_i_per_million")


def sorted_hazard_month(hazard_month: DataFrame) -> DataFrame:
    """Hazard-month rows in chronological order with their position.

    Bounded: at most 14 tags times 492 gated months.
    """
    w = Window.orderBy(*hazard_month_order())
    return hazard_month.select(F.row_number().over(w).alias("pos"), "hazard_tag", "initiated_year",
                               "initiated_month", "recalls")


# ---------------------------------------------------------------- top-k views

def _top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First n rows in order with pos 1..n: a distributed top-k, then a window over n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_firms(watchlist: DataFrame, n: int = rules.TOP_FIRMS) -> DataFrame:
    """The first n watchlist firms."""
    top = watchlist.where(F.col("watch_rank") <= n)
    return top.select(F.col("watch_rank").cast("int").alias("pos"), "firm_key", "example_name", "firm_flag",
                      "recalls_rolling_3yr", "initiated_year")


def top_firms_from_scorecard(scorecard: DataFrame, n: int = rules.TOP_FIRMS) -> DataFrame:
    """The first n watchlist firms straight from the scorecard, as a top-k without ranking every firm."""
    latest = latest_row_per_firm(scorecard)
    return _top(latest, watchlist_order(), n).select(
        "pos", "firm_key", "example_name", "firm_flag", "recalls_rolling_3yr", "initiated_year")


def latest_year_slice(state_year: DataFrame) -> DataFrame:
    """State-year rows of the single latest initiation year in the mart."""
    latest = state_year.agg(F.max("initiated_year").alias("_latest"))
    return (state_year.join(F.broadcast(latest), F.col("initiated_year") == F.col("_latest"))
            .select("state", "initiated_year", "recall_exposures", "class_i_per_million"))


def top_state_burden(state_year: DataFrame, n: int = rules.TOP_STATES) -> DataFrame:
    """States of the latest year with the highest stored Class I rate, lowest code on ties."""
    order = [F.col("class_i_per_million").desc(), F.col("state").asc()]
    return _top(latest_year_slice(state_year), order, n).select("pos", "state", "initiated_year",
                                                                 "class_i_per_million")


def hazard_totals(hazard_month: DataFrame) -> DataFrame:
    """Total recalls per hazard tag over all months."""
    return hazard_month.groupBy("hazard_tag").agg(F.sum("recalls").cast("long").alias("recalls"))


def top_hazard_tags(hazard_month: DataFrame, n: int = rules.TOP_HAZARDS) -> DataFrame:
    """The n tags with the most recalls, ties to the lower tag."""
    return hazard_totals(hazard_month).orderBy(F.col("recalls").desc(), F.col("hazard_tag").asc()).limit(n)


def semi_join_top_hazards(hazard_month: DataFrame, n: int = rules.TOP_HAZARDS) -> DataFrame:
    """Every hazard-month row of the n busiest tags; the tag list is at most n rows, so it is broadcast."""
    top = F.broadcast(top_hazard_tags(hazard_month, n).select("hazard_tag"))
    return hazard_month.join(top, "hazard_tag", "left_semi").select(
        "hazard_tag", "initiated_year", "initiated_month", "recalls", "class_i")


def month_period(hazard_month: DataFrame) -> DataFrame:
    """Hazard-month rows with period, the first day of their month."""
    return hazard_month.select("hazard_tag", "initiated_year", "initiated_month",
                               fx.month_start("initiated_year", "initiated_month").alias("period"))


def top_hazard_trend(hazard_month: DataFrame, n: int = rules.TOP_HAZARDS) -> DataFrame:
    """Monthly recall series of the n busiest tags, keyed by first-of-month period."""
    rows = semi_join_top_hazards(hazard_month, n)
    return rows.select("hazard_tag", fx.month_start("initiated_year", "initiated_month").alias("period"),
                       "recalls")


def hazard_mean_lag(hazard_month: DataFrame) -> DataFrame:
    """Per tag, the unweighted mean of the stored (rounded) monthly mean classification lags.

    The stored values have one decimal, so they are summed as whole tenths:
    the mean is exact and independent of summation order.
    """
    tenths = F.round(F.col("avg_days_to_classify") * 10).cast("long")
    return hazard_month.groupBy("hazard_tag").agg(
        (F.sum(tenths) / (F.count(tenths) * F.lit(10.0))).alias("mean_days_to_classify"))


def top_classification_lag(hazard_month: DataFrame, n: int = rules.TOP_LAG_HAZARDS) -> DataFrame:
    """The n tags with the slowest mean monthly classification lag, nulls last, ties to the lower tag."""
    order = [F.col("mean_days_to_classify").desc_nulls_last(), F.col("hazard_tag").asc()]
    return _top(hazard_mean_lag(hazard_month), order, n).select("pos", "hazard_tag", "mean_days_to_classify")


# ---------------------------------------------------------------- headline

HEADLINE_COLUMNS = (
    ("silver_recalls", "long"), ("distinct_firms", "long"), ("class_i", "long"), ("stale_ongoing", "long"),
    ("avg_name_variants", "double"), ("top_firm", "string"), ("top_firm_flag", "string"),
    ("top_firm_3yr", "long"), ("worst_state", "string"), ("worst_state_year", "int"),
    ("worst_state_class_i_per_m", "double"),
)


def headline(snapshot: DataFrame, top_firm: DataFrame, top_state: DataFrame) -> DataFrame:
    """One summary row: snapshot counts, the first watchlist firm and the latest year's worst state.

    ``top_firm`` and ``top_state`` hold at most one row each. The three parts are
    stacked and folded with one aggregate, each field coming from its own part,
    so missing firms or states leave their fields null.
    """
    def part(df: DataFrame, mapping: dict[str, Column]) -> DataFrame:
        return df.select(*[mapping.get(name, F.lit(None)).cast(t).alias(name) for name, t in HEADLINE_COLUMNS])

    stacked = part(snapshot, {
        "silver_recalls": F.col("recalls"), "distinct_firms": F.col("distinct_firms"),
        "class_i": F.col("class_i"), "stale_ongoing": F.col("stale_ongoing"),
        "avg_name_variants": F.round("avg_name_variants", 2),
    }).unionByName(part(top_firm, {
        "top_firm": F.col("example_name"), "top_firm_flag": F.col("firm_flag"),
        "top_firm_3yr": F.col("recalls_rolling_3yr"),
    })).unionByName(part(top_state, {
        "worst_state": F.col("state"), "worst_state_year": F.col("initiated_year"),
        "worst_state_class_i_per_m": F.col("class_i_per_million"),
    }))
    return stacked.agg(*[F.max(name).alias(name) for name, _ in HEADLINE_COLUMNS])


def state_exposure_trend(state_year: DataFrame) -> DataFrame:
    """Each state's exposures per year, and their change from the nearest earlier year that has any.

    listed_change leaves out nationwide recalls, which raise every state alike. The
    last three columns are null in a state's first year.
    """
    years = Window.partitionBy("state").orderBy("initiated_year")
    change = lambda c: F.col(c) - F.lag(c).over(years)
    return state_year.select(
        "state", "initiated_year", "recall_exposures", "listed_exposures",
        F.lag("initiated_year").over(years).alias("prev_year"), change("recall_exposures").alias("exposure_change"),
        change("listed_exposures").alias("listed_change"))


def firm_hazard_profile(recalls: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Each watchlist firm's dated recalls per hazard tag, with the tag's share of them and the firm's flag.

    The shares' window runs over a firm's tags, not its recalls.
    """
    per_tag = recalls.where(F.col("initiated_year").isNotNull()).groupBy("firm_key", "hazard_tag").agg(
        F.count(F.lit(1)).alias("recalls"), F.sum("is_class_i").cast("long").alias("class_i"))
    of_firm = per_tag.withColumn("_all", F.sum("recalls").over(Window.partitionBy("firm_key")))
    flags = latest_row_per_firm(scorecard).select("firm_key", "firm_flag")
    return of_firm.join(flags, "firm_key").select(
        "firm_key", "hazard_tag", "recalls", "class_i",
        fx.rounded_ratio("recalls", "_all", 1, scale=100).alias("hazard_pct"), "firm_flag")


def hazard_year_shift(hazard_month: DataFrame) -> DataFrame:
    """Each hazard tag's share of every year's recalls, and its change from the nearest earlier year.

    A tag without recalls in a year has a row with 0. Tags and years are few, as the data
    model bounds them, so a year's counts fit in one map.
    """
    per_year = hazard_month.groupBy("initiated_year", "hazard_tag").agg(F.sum("recalls").alias("n")).groupBy(
        "initiated_year").agg(F.map_from_entries(F.collect_list(F.struct("hazard_tag", "n"))).alias("by_tag"),
                              F.sum("n").alias("_all"))
    tags = F.array_distinct(F.flatten(F.collect_list(F.map_keys("by_tag")).over(Window.partitionBy())))
    counts = per_year.withColumn("_tags", tags).withColumn("hazard_tag", F.explode("_tags")).withColumn(
        "recalls", F.coalesce(F.try_element_at("by_tag", F.col("hazard_tag")), F.lit(0)).cast("long"))
    shares = counts.withColumn("share_pct", fx.rounded_ratio("recalls", "_all", 1, scale=100))
    before = F.lag("share_pct").over(Window.partitionBy("hazard_tag").orderBy("initiated_year"))
    return shares.select("hazard_tag", "initiated_year", "recalls", "share_pct",
                         F.round(F.col("share_pct") - before, 1).alias("share_change"))


def recall_event_summary(recalls: DataFrame) -> DataFrame:
    """Recalls, main firm, severity, open recalls, first date and reach of each recall event.

    Recalls without an event share the row with a null event_id. Counts are summed
    per event and firm first, and an event's states are the bits of one number, so no
    row per recall and state is made.
    """
    codes = F.array(*map(F.lit, rules.STATE_CODES))
    bits = F.aggregate("states", F.lit(0).cast("long"), lambda mask, s: mask.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), (F.array_position(codes, s) - 1).cast("int"))))
    still_open = F.col("status").eqNullSafe(rules.STATUS_ONGOING) & (F.col("is_stale_ongoing") == 0)
    per_firm = recalls.groupBy(F.when(F.col("event_id") != "", F.col("event_id")).alias("event_id"), "firm_key").agg(
        F.count(F.lit(1)).alias("recalls"), F.min("class_rank").alias("worst_class_rank"),
        F.sum(still_open.cast("int")).alias("open_recalls"), F.min("initiated_on").alias("first_initiated_on"),
        F.bit_or(bits).alias("states"))
    return per_firm.groupBy("event_id").agg(
        F.min(F.struct((-F.col("recalls")).alias("n"), "firm_key"))["firm_key"].alias("firm_key"),
        F.sum("recalls").alias("recalls"), F.min("worst_class_rank").alias("worst_class_rank"),
        F.sum("open_recalls").alias("open_recalls"), F.min("first_initiated_on").alias("first_initiated_on"),
        F.bit_count(F.bit_or("states")).cast("long").alias("states"))
