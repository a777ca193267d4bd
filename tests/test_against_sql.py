"""Every job whose result SQL can state exactly, compared with the SQL stating its result."""

import os

import pytest

from tests.support import PACKAGE, compare
from voltledger import jobs

ORDERED = {"yearly_consumption_report", "yearly_consumption_per_contract"}
NAMES = sorted(p.stem for p in PACKAGE.rglob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_result_sql(spark, tables_dir, name):
    compare(getattr(jobs, name)(spark, tables_dir), tables_dir, name, ordered=name in ORDERED)
