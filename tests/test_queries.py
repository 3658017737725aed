"""Compare every exact query with its reference SQL on sample and synthetic edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from importlib import import_module

import pytest

from shelfpulse.plans import demand, estimates
from shelfpulse.plans.index import all_queries
from shelfpulse.sources.scratch import create_scratch_database
from tests.datasets import generate_edge_case_tables, write_data_folder
from tests.support import assert_matches_sql, get_physical_plan

EXACT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ != estimates.__name__
}
CALENDAR_QUERY_NAMES = [
    name for name, query in EXACT_QUERIES.items() if query.__module__ == demand.__name__
]

# These queries only report on, or add runs to, a job that another query covers on the same data.
REDUNDANT_QUERY_NAMES = {
    "demand_classes",
    "bucket_histogram",
    "product_curation",
    "customer_metrics_history",
}

# (first order date, number of days), covering zero days, one day and exactly one lead time.
CALENDARS = {
    "undated": (date(1992, 1, 1), 0),
    "one_day": (date(1992, 2, 29), 1),
    "february": (date(1993, 2, 1), 28),
}

CASES = [
    *[(data, name) for data in ("sample", "awkward") for name in EXACT_QUERIES],
    *[("empty", name) for name in EXACT_QUERIES if name not in REDUNDANT_QUERY_NAMES],
    *[
        (data, name)
        for data in CALENDARS
        for name in (*CALENDAR_QUERY_NAMES, "demand_reconciliation")
    ],
]


def check(spark, name, data_dir):
    query = EXACT_QUERIES[name]
    session = spark.newSession()
    session.catalog.setCurrentDatabase(create_scratch_database(session, "test"))
    result = query(session, str(data_dir))
    sql = getattr(import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL")
    assert_matches_sql(result, sql, data_dir)
    plan = get_physical_plan(result)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


@pytest.fixture(scope="module")
def folders(data_root, awkward, empty, tmp_path_factory):
    calendar_dirs = {
        data: write_data_folder(
            tmp_path_factory.mktemp(data), generate_edge_case_tables(1, *calendar)
        )
        for data, calendar in CALENDARS.items()
    }
    return {
        "sample": data_root / "sf0.001",
        "awkward": awkward,
        "empty": empty,
    } | calendar_dirs


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (data, name): pool.submit(check, spark, name, folders[data])
        for data, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(checks, data, name):
    checks[data, name].result()
