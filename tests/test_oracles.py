"""Differential tests: every job that has DuckDB SQL stating its result must match it,
on the small extract set and on the set with nulls, repeats and odd rows."""

from __future__ import annotations

import os

import pytest

from campaignlens import jobs
from campaignlens.plans.oracles import oracle_queries
from tests.compare import diff, duck

ORACLES = oracle_queries()
JOBS = {
    "read_raw_source": jobs.read_raw_source, "load_raw_sources": jobs.load_raw_sources_job,
}
for _name in ORACLES:
    if _name not in JOBS:
        JOBS[_name] = getattr(jobs, _name)


def _check(spark, source_dir: str, name: str):
    df = JOBS[name](spark, source_dir)
    expected = duck(source_dir).execute(ORACLES[name])
    cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    problems = diff(df.collect(), exp_rows)
    assert not problems, f"{name}:\n{problems}"


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle_small(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle_odd(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd extract set")
    if name == "incremental_upsert":
        pytest.skip("replayed day by day in test_history")
    _check(spark, odd, name)
