"""Every report that has reference SQL returns exactly what the SQL returns.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys. The reports built on distinct-count sketches are compared with
exact distinct counts; at these sizes every bucket is small enough for the
sketch to be exact.
"""

import os

import pytest

from footfall.plans import reports
from footfall.plans.oracles import oracle_queries
from tests.sql_compare import assert_same, duck

SQL = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, tables, name):
    root, con = tables
    report = getattr(reports, f"{name}_report")
    assert_same(report(spark, root), con, SQL[name])
