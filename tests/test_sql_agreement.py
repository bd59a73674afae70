"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from salescurve.cli import discover_jobs
from tests.support import assert_matches_sql


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{discover_jobs()[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


# Streaming jobs are checked against their SQL in `test_streaming`, with out-of-order data and restarts.
JOBS_WITH_SQL = [
    name
    for name in discover_jobs()
    if get_reference_sql(name) and not name.startswith("stream_")
]

MAIN_JOBS = [
    "extract_run",
    "physical_sales_extract",
    "digital_sales_extract",
    "national_sales_curves",
    "feed_source_reconciliation",
    "forecast_fixed_degree",
]

CASES = [(name, "awkward") for name in JOBS_WITH_SQL] + [
    (name, "generated") for name in MAIN_JOBS
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, sample_dir, shared_forecasters
) -> Iterator[dict]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    dataset_dirs = {"awkward": awkward_dir, "generated": sample_dir}

    def compare_with_sql(job_name: str, dataset: str) -> None:
        input_dir = dataset_dirs[dataset]
        assert_matches_sql(
            discover_jobs()[job_name](spark, input_dir),
            input_dir,
            get_reference_sql(job_name),
        )

    selected_items = [
        item for item in request.session.items if item.path == request.path
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
