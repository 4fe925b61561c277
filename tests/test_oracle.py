"""Every job with an oracle statement equals it, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from recallhouse.plans import jobs, oracle_statements

from .compare import diff, duckdb_rows

NAMES = oracle_statements.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_oracle(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    cols, rows = duckdb_rows(folder, oracle_statements.statement(name))
    if set(cols) < set(df.columns):
        # free-text columns such as a gate's note are not part of the oracle
        df = df.select(*cols)
    problem = diff(df.collect(), df.columns, rows, cols)
    assert not problem, f"{name} on {which}: {problem}"
