"""Test that every job with an exact result matches its reference SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from runrate.catalog import all_queries
from runrate.definitions import load_definition, find_definition_files
from tests.support.compare import assert_matches_sql
from tests.support.records import write_inputs

QUERIES = all_queries()
SETTINGS = ("sample", "awkward", "empty")
# These jobs return estimates and are tested separately in test_estimates and test_quality.
QUERIES_WITHOUT_DEFINITION = {
    "annual_price_model",
    "approx_customer_counts",
    "approx_mrr_quantiles",
    "approx_source_profile",
    "churn_risk_model",
    "customer_clusters",
}


@pytest.fixture(scope="module")
def settings(
    spark, strained, small_data, awkward_data, tmp_path_factory
) -> dict[str, tuple[SparkSession, str]]:
    empty_data = write_inputs(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": (spark, small_data),
        "awkward": (strained, awkward_data),
        "empty": (spark, empty_data),
    }


@pytest.fixture(scope="module")
def results(request, settings) -> Iterator[dict[tuple[str, str], Future]]:
    """Start the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, setting: str) -> pa.Table:
        stream_options = {"files_per_batch": 1} if name.startswith("stream_") else {}
        with catalog_lock if name == "vault_catalog_tables" else nullcontext():
            return QUERIES[name](*settings[setting], **stream_options).toArrow()

    catalog_lock = Lock()
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["setting"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_sql_definition(results, settings, name, setting):
    if (name, setting) == ("star_full_refresh", "empty"):
        assert "no data rows" in str(results[name, setting].exception())
    elif name in QUERIES_WITHOUT_DEFINITION:
        assert results[name, setting].result().num_rows > 0 or setting == "empty"
    else:
        assert_matches_sql(
            results[name, setting].result(), load_definition(name), settings[setting][1]
        )


def test_every_exact_job_has_sql_definition():
    assert QUERIES.keys() - find_definition_files().keys() == QUERIES_WITHOUT_DEFINITION
