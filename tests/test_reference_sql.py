"""Each job with reference SQL returns exactly the rows the SQL computes in DuckDB.

Checked on the regular tables and on the small "odd" copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from contrail.plans.catalog import job
from contrail.plans.reference_sql import all_sql

from .compare import assert_same_rows, duck

SQL = all_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    result = job(name)(spark, base)
    got = [tuple(r) for r in result.collect()]
    con = duck(base)
    rel = con.sql(SQL[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(got, rel.fetchall())
