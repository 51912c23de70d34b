"""Compare every job that has reference SQL with that SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from linepulse.cli import discover_jobs
from linepulse.sources.schemas import TABLES
from tests.building import oversized_keys, write_table
from tests.comparing import assert_matches_sql


def _get_reference_sql(job):
    sql_module = (
        "linepulse.streaming.results_sql"
        if ".streaming." in job.__module__
        else f"{job.__module__}_sql"
    )
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if _get_reference_sql(job)
}


def test_reference_sql_is_discovered():
    assert len(JOBS_WITH_SQL) >= 74


@pytest.fixture(scope="module")
def empty_fleet(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module", params=["fleet", "awkward_fleet", "empty_fleet"])
def comparisons(request, spark):
    """Run the selected jobs' comparisons concurrently on one dataset and return the completed futures by job name."""
    data_dir = request.getfixturevalue(request.param)
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(job):
        assert_matches_sql(job(spark, data_dir), _get_reference_sql(job), data_dir)

    skew_context = (
        oversized_keys(spark) if request.param == "awkward_fleet" else nullcontext()
    )
    with skew_context, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, JOBS_WITH_SQL[name])
            for name in sorted(job_names)
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_sql(comparisons, name):
    comparisons[name].result()
