"""Compare each plan with its reference SQL, where available, on typical, adversarial and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from rowtide.cli import plans
from rowtide.core.scratch import scratch_scope
from tests.helpers import assert_same_rows, connect_duckdb

PLANS = plans()
SQL_MODULES = {
    name: import_module(f"{plan.__module__}_sql") for name, plan in PLANS.items()
}
STATEMENTS = {
    name: getattr(module, name.upper(), None) for name, module in SQL_MODULES.items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected plans' comparisons concurrently, each in its own session to isolate temporary views."""

    def compare(name: str) -> None:
        with scratch_scope():
            assert_same_rows(
                PLANS[name](spark.newSession(), data_dir),
                connect_duckdb(data_dir).sql(STATEMENTS[name]),
            )

    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in dict.fromkeys(selected_plans)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if statement]
)
def test_plan_matches_sql(comparisons, name):
    comparisons[name].result()
