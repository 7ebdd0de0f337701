"""Every job that has a SQL statement must return exactly what DuckDB makes of that statement."""

from __future__ import annotations

import pytest

from hourledger.catalog import all_jobs
from hourledger.operators import joins
from hourledger.sqlcheck import has_sql
from tests.helpers import NO_BROADCAST, assert_matches_sql, run_selected_jobs, settings

STATED_JOBS = [job for job in all_jobs() if has_sql(job.__name__)]


@pytest.fixture(scope="module", params=["sample", "awkward", "awkward-salted"])
def comparisons(request, spark):
    """Each job's comparison. When salted, every lookup is joined as if it were a large one."""
    name, _, salted = request.param.partition("-")
    folder = request.getfixturevalue(name)

    def compare(job) -> None:
        assert_matches_sql(job(spark, folder), job.__name__, folder)

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, NO_BROADCAST if salted else {}
    ):
        if salted:
            patch.setattr(joins, "SALTS", 3)
        return run_selected_jobs(request, compare)


def test_most_jobs_are_stated_in_sql():
    assert len(STATED_JOBS) > len(all_jobs()) / 2


@pytest.mark.parametrize("job", STATED_JOBS, ids=lambda job: job.__name__)
def test_job_agrees_with_its_sql(comparisons, job):
    comparisons[job].result()
