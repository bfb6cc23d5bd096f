"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables.

Runs on the smallest scale and on the copy of the tables with NULLs,
repeated rows and repeated keys.
"""

import os

import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.oracle import ORACLE_SQL
from tests.compare import diff_rows, duckdb_rows

DATASETS = ["sf0.001", "odd"]
# The first run takes all that was loaded before it, so fewer nights still cover all postings.
ARGUMENTS = {"nightly_incremental_load": {"first": "2024-12-15"}}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, name, dataset):
    base = os.path.join(data_root, dataset)
    if not os.path.exists(base):
        pytest.skip(f"no {dataset} tables")
    df = getattr(jobs, name)(spark, base, **ARGUMENTS.get(name, {}))
    cols, expected = duckdb_rows(base, ORACLE_SQL[name])
    assert cols == df.columns
    problem = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
