"""Plan checks: every job stays inside the JVM and pairs rows only through keyed joins."""

from __future__ import annotations

import os

import pytest

from recallhouse.operators import marts, silver
from recallhouse.plans import jobs
from recallhouse.sources import tables

# Jobs that only build a lazy plan (the writing jobs run actions as they are built and are checked elsewhere).
PLAN_JOBS = (
    "agg_firm_year", "agg_state_year", "agg_hazard_month", "rolling_recalls", "cumulative_class_i", "firm_watchlist", "sorted_scorecard", "top_firms", "top_state_burden", "top_hazard_trend",
    "top_classification_lag", "quality_gates", "quality_verdict", "firm_key_label_agreement",
    "approx_distinct_firms_by_year", "approx_report_lag_quantiles", "scan_api_pages", "multi_source_recalls",
    "join_state_population", "state_year_listed_rates", "firm_calendar_rolling_recalls",
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def tiny() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_or_pairwise_operators(spark, tiny, name):
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_scan_reads_only_needed_columns(spark, tiny):
    months = marts.gold_hazard_month(silver.clean_recalls(tables.enforcement_raw(spark, tiny)))
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "product_description" not in plan and "code_info" not in plan


def test_dedupe_is_reduced_before_the_shuffle(spark, tiny):
    recalls = silver.silver_recall(silver.clean_recalls(tables.enforcement_raw(spark, tiny)))
    plan = recalls._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
