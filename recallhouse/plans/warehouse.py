"""The recall warehouse: eight Parquet tables rebuilt together, exposed as SQL views.

Every rebuild writes a complete new version folder and then commits it with
a small marker file; readers always take the newest committed version. A
rebuild stopped part-way leaves an uncommitted folder that nobody reads, so
running it again gives the same tables as an uninterrupted run. Nothing is
overwritten or deleted in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bronze, marts, quality, reports, silver
from ..operators.dedupe import keep_first_of_repeated

TABLES: tuple[str, ...] = (
    "bronze_enforcement", "dim_state", "silver_recall", "silver_firm", "silver_exposure",
    "gold_firm_scorecard", "gold_state_year", "gold_hazard_month",
)

REPORTS: tuple[str, ...] = ("firm_watchlist", "state_year", "hazard_month", "quality_gates", "firm_scorecard_full")

_COMMITS = "_commits"


@dataclass
class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible path shared by the cluster)."""

    spark: SparkSession
    root: str

    # ------------------------------------------------------------ versions

    def _version_path(self, version: str) -> str:
        return f"{self.root.rstrip('/')}/{version}"

    def current_version(self) -> str | None:
        """The newest committed version, or None before the first rebuild."""
        try:
            commits = self.spark.read.option("recursiveFileLookup", True).text(
                f"{self.root.rstrip('/')}/{_COMMITS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = commits.agg(F.max("value").alias("v")).take(1)
        return row[0]["v"] if row and row[0]["v"] else None

    def _next_version(self) -> str:
        """A name that sorts after every committed version, whatever the clock of the host says."""
        last = self.current_version()
        number = int(last[1:].split("-")[0]) + 1 if last else 1
        return f"v{number:015d}-{uuid.uuid4().hex[:8]}"

    def table(self, name: str, version: str | None = None) -> DataFrame:
        """One stored table of a version (the current one by default)."""
        version = version or self.current_version()
        if version is None:
            raise ValueError("the warehouse has no committed version yet")
        stored = self.spark.read.parquet(f"{self._version_path(version)}/{name}")
        return silver.silver_recall(stored) if name == "silver_recall" else stored

    def register_views(self, version: str | None = None) -> None:
        """Expose the eight tables of a version as temporary views named after them."""
        version = version or self.current_version()
        for name in TABLES:
            self.table(name, version).createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run ad-hoc Spark SQL over the current tables."""
        self.register_views()
        return self.spark.sql(query)

    # ------------------------------------------------------------ rebuild

    def rebuild(self, raw: DataFrame, population: DataFrame) -> DataFrame:
        """Replace all eight tables from raw records and the state population; returns
        (table_name, row_count) per table, counted on the written files.

        The cleaned, deduped recalls are written once, as silver_recall with two short columns more, and read
        back. So the dedupe shuffle and the regular expressions run once for all the
        tables that derive from them, and long texts are stored once beside bronze.
        """
        version = self._next_version()
        path = self._version_path(version)

        def write(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}/{name}")
            return self.spark.read.parquet(f"{path}/{name}")

        write(bronze.bronze_enforcement(raw), "bronze_enforcement")
        dim = write(marts.dim_state(population), "dim_state")
        base = write(silver.stored_recalls(silver.clean_recalls(raw, first=keep_first_of_repeated)), "silver_recall")
        firms = write(silver.silver_firm(base), "silver_firm")
        write(silver.silver_exposure(base), "silver_exposure")
        write(marts.gold_firm_scorecard(base, firms), "gold_firm_scorecard")
        write(marts.gold_state_year(base, dim), "gold_state_year")
        write(marts.gold_hazard_month(base), "gold_hazard_month")
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.root.rstrip('/')}/{_COMMITS}/{version}")
        self.register_views(version)
        return self.row_counts(version)

    def row_counts(self, version: str | None = None) -> DataFrame:
        """(table_name, row_count) of the eight tables of a version."""
        version = version or self.current_version()
        parts = [self.table(n, version).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count") for n in TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def load_counts(self) -> DataFrame:
        """silver_recalls and bronze_rows of the current version, as one row."""
        one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
        rows = (self.table("silver_recall").select(one.alias("silver_recalls"), zero.alias("bronze_rows"))
                .unionByName(self.table("bronze_enforcement").select(zero.alias("silver_recalls"),
                                                                     one.alias("bronze_rows"))))
        return rows.agg(F.coalesce(F.sum("silver_recalls"), zero).alias("silver_recalls"),
                        F.coalesce(F.sum("bronze_rows"), zero).alias("bronze_rows"))

    # ------------------------------------------------------------ derived outputs

    def snapshot(self) -> DataFrame:
        """The quality snapshot of the current silver tables."""
        return quality.quality_snapshot(self.table("silver_recall"), self.table("silver_exposure"),
                                        self.table("silver_firm"))

    def watchlist(self) -> DataFrame:
        return reports.firm_watchlist(self.table("gold_firm_scorecard"))

    def report_frames(self) -> dict[str, tuple[DataFrame, list]]:
        """The five published reports with their sort orders."""
        scorecard = self.table("gold_firm_scorecard")
        watch = self.watchlist()
        gates = quality.quality_gates(self.snapshot()).withColumn("_gate", F.monotonically_increasing_id())
        return {
            "firm_watchlist": (watch, [F.col("watch_rank")]),
            "state_year": (self.table("gold_state_year"), reports.state_year_order()),
            "hazard_month": (self.table("gold_hazard_month"), reports.hazard_month_order()),
            "quality_gates": (gates, [F.col("_gate")]),
            "firm_scorecard_full": (scorecard, reports.scorecard_order()),
        }

    def export_reports(self, folder: str, single_file: bool = False) -> DataFrame:
        """Write the five reports as CSV with headers, in their sort orders, under ``folder``
        (which must not exist yet); returns (report, row_count) counted on the written files.

        Sorted output is range-partitioned, so the part files, taken in name
        order, hold the rows in report order. ``single_file`` merges each report
        into one file; use it only for reports known to be small.
        """
        for name, (df, order) in self.report_frames().items():
            out = df.orderBy(*order).drop("_gate")
            if single_file:
                out = out.coalesce(1)
            (out.write.mode("errorifexists").option("header", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(f"{folder.rstrip('/')}/{name}"))
        parts = [self.spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                 .csv(f"{folder.rstrip('/')}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("report"), "row_count") for n in REPORTS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def headline(self, snapshot: DataFrame | None = None) -> DataFrame:
        """The one-row run summary over the current tables, and their quality snapshot if it is at hand."""
        return reports.headline(snapshot or self.snapshot(), reports.top_firms_from_scorecard(self.table("gold_firm_scorecard"), 1),
                                reports.top_state_burden(self.table("gold_state_year"), 1))
