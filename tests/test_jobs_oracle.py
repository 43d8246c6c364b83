"""Each read-only job equals its reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillflow import jobs, sql

NAMES = sql.available()


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name)), name


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_data(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql.load(name), odd)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_at_sf001(spark, sf01, name):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sql.load(name), sf01)
