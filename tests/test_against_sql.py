"""Check that each job returns the same schema and rows as its reference SQL, if it has any."""

import pytest

from tests.support import assert_matches_sql, jobs_with_sql

pytestmark = pytest.mark.side_by_side

JOBS = jobs_with_sql()


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(spark, data_dirs, name, data):
    job, query = JOBS[name]
    assert_matches_sql(job(spark, data_dirs[data]), query, data_dirs[data])
