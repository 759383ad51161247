"""Each job with a DuckDB statement of its result must return the same rows."""

import pytest

from stockshift.plans import catalogue, masterdata, migration, oracles, reports, sales, sources, stock, streams
from tests.helpers import ALL_TABLES, duck_rows, norm_rows

MODULES = (catalogue, masterdata, reports, sales, migration, sources, stock, streams)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracles.oracle_queries()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_oracle(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = norm_rows(_job(name)(spark, data_dir).collect())
    want = norm_rows(duck_rows(data_dir, oracles.oracle_queries()[name], ALL_TABLES))
    assert len(got) == len(want)
    assert got == want
