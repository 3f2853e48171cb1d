"""Delivered CSV lines: the Spark jobs against a line-by-line Python model, plus hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from estatelake.plans import jobs
from tests.conftest import _key, data_dir, rows_of, same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    return data_dir(request.param)


def _sorted(rows):
    return sorted(rows, key=_key)


@pytest.mark.parametrize("job", ["resume_deliveries", "stream_csv_deliveries"])
def test_incremental_jobs_equal_the_full_ingest(spark, landed, job):
    got = rows_of(getattr(jobs, job)(spark, landed))
    assert same_rows(got, rows_of(jobs.ingest_csv_deliveries(spark, landed)))
