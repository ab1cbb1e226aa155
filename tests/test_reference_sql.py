"""Every job with a reference statement returns exactly the statement's rows."""

import os

import pytest

from netscope.plans import batch, streams
from netscope.plans.reference_sql import ORACLE_SQL
from tests.compare import duckdb_views, rows_of_duckdb, rows_of_spark
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    job = getattr(batch, name, None) or getattr(streams, name)
    df = job(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duckdb(con, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert got == want
