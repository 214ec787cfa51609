"""Each query with reference SQL gives the same rows as DuckDB running that
SQL over the same tables (order-insensitive, floats to 6 decimals)."""

import pytest

from paddock import jobs
from paddock.plans.oracle import sql_for, sql_names

from tests.compare import diff, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, sf_small, con, name):
    ours = getattr(jobs, name)(spark, sf_small)
    got = rows_of_spark(ours)
    want = rows_of_duck(con, sql_for(name))
    extra, missing = diff(got, want)
    assert not extra and not missing, (
        f"{name}: {len(got)} vs {len(want)} rows; extra {extra}; "
        f"missing {missing}")
