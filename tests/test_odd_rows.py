"""Every job on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.test_jobs_match_sql import JOBS


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
def test_job_matches_its_sql_on_odd_rows(spark, odd_dir, module, name):
    job = getattr(module, name)
    assert_same_rows(job(spark, odd_dir), odd_dir, getattr(module, name.upper() + "_SQL"))
