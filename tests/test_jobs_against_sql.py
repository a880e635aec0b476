"""Every job with a SQL statement of its result returns exactly those rows."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck_for
from starmart.plans import ingest_jobs, pattern_jobs, profile_jobs, report_jobs, star_jobs, status_jobs

MODULES = [star_jobs, report_jobs, profile_jobs, status_jobs, ingest_jobs, pattern_jobs]


def _cases():
    for module in MODULES:
        for name, value in vars(module).items():
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[: -len("_SQL")].lower()
            if callable(getattr(module, job, None)):
                yield pytest.param(module, job, value, id=job)


CASES = list(_cases())


def test_every_job_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module,job,sql", CASES)
def test_job_matches_sql(spark, sf001, duck001, module, job, sql):
    assert_same_rows(getattr(module, job)(spark, sf001), duck001, sql)


@pytest.fixture(scope="module")
def odd_data(data_root):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows data set next to the scale folders")
    return folder, duck_for(folder)


@pytest.mark.parametrize("module,job,sql", CASES)
def test_job_matches_sql_on_odd_rows(spark, odd_data, module, job, sql):
    folder, con = odd_data
    assert_same_rows(getattr(module, job)(spark, folder), con, sql)
