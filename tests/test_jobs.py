"""Compare each non-model job with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimstar.catalog import JOBS
from tests.expectations import NON_MODEL_JOBS, check_result
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import NO_BROADCAST_SETTINGS

# The edge-case run also forces shuffle joins, as on large datasets, and uses a time zone with daylight saving time.
SESSION_SETTINGS = {
    "sample": {},
    "odd": {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


@pytest.fixture(scope="module")
def checks(request, spark, tables, tmp_path_factory):
    """Yield futures for the selected checks, run concurrently because one job on small tables leaves most cores idle."""
    edge_case_tables = make_edge_case_tables()
    folders = {
        "sample": tables,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(edge_case_tables, [])
        ),
    }

    def check_job(name, data):
        session = spark.newSession()
        for setting, value in SESSION_SETTINGS[data].items():
            session.conf.set(setting, value)
        check_result(name, JOBS[name](session, folders[data]), folders[data])

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["data"]): pool.submit(check_job, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", NON_MODEL_JOBS)
@pytest.mark.parametrize("data", SESSION_SETTINGS)
def test_job_matches_reference_sql(checks, name, data):
    checks[name, data].result()
