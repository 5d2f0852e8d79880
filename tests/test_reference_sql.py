"""Every job that has reference SQL returns the same rows as that SQL run by
DuckDB over the same landing tables: the small scale and the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import compare_rows, duck, reference_rows, spark_rows
from valuecraft.plans import batch, incremental, live, warehouse
from valuecraft.plans.reference_sql import ORACLES

MODULES = (batch, incremental, live, warehouse)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = job(name)(spark, root)
    ref = reference_rows(duck(root), ORACLES[name], df.columns)
    problems = compare_rows(spark_rows(df), ref, rel=1e-9, abs_=1e-6)
    assert not problems, "\n".join(problems)
