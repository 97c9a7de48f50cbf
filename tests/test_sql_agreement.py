"""Every report equals its SQL statement, on the smallest tables and on the odd copy.

The odd copy holds nulls, repeated rows and repeated keys.
"""

import os

import pytest

from hourbook.plans import sql
from hourbook.plans import jobs
from tests.oracle import diff, duck_connection

NAMES = sql.names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, f"{name}_job")
    problem = diff(job(spark, root), duck_connection(root), sql.load(name))
    assert problem is None, problem
