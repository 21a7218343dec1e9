"""Test that every plan with a reference SQL query returns exactly the same rows as that query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import tillstream.plans
from tests.comparing import assert_matches_sql

MODULES = [
    importlib.import_module(f"tillstream.plans.{module.name}")
    for module in pkgutil.iter_modules(tillstream.plans.__path__)
]
PLANS = [
    pytest.param(plan, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name, plan in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently in one Spark session, since small streaming queries are mostly idle."""

    def compare(archive, plan, sql):
        assert_matches_sql(plan(spark, archive), archive, sql)

    cases = {
        item.name: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(
            compare, request.getfixturevalue(case["tables"]), case["plan"], case["sql"]
        )
        for name, case in cases.items()
    }
    pool.shutdown(cancel_futures=True)
    assert not spark.streams.active


@pytest.mark.parametrize(("plan", "sql"), PLANS)
@pytest.mark.parametrize("tables", ["odd_archive", "sample_archive", "empty_archive"])
def test_plan_matches_reference_sql(request, comparisons, tables, plan, sql):
    comparisons[request.node.name].result()
