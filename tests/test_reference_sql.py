"""Jobs whose result plain SQL can state agree with that SQL run by DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck_pandas, spark_pandas

from fieldmap.plans import climate, evaluation, features, labels, maps, observations, tabular
from fieldmap.plans.sql import reference_sql
from fieldmap.streaming import jobs as streams

MODULES = (climate, observations, labels, features, evaluation, maps, tabular, streams)
SQL = reference_sql()


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck_pandas(data_dir, SQL[name])
    actual = spark_pandas(job(name)(spark, data_dir))
    assert_same_rows(actual, expected, rel=1e-6, abs_tol=1e-6)
