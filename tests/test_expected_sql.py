"""Every job with expected-result SQL returns the same rows as that SQL."""

import pytest

from tagstream.plans import jobs
from tagstream.plans.expected import expected_sql, expected_sql_names
from tests.compare import diff, rows_of_spark, rows_of_sql, same
from tests.conftest import table_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, folder):
    data_dir = table_folder(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(expected_sql(name), data_dir)
    assert same(got, want), diff(got, want)
    if folder == "sf0.01" and name not in ("resume_after_stop",):
        assert sum(got.values()) > 0
