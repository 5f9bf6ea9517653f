"""Test that every operator and the pipeline return the same rows when shuffle files are lost mid-run."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from viewledger.llm import queries

QUERIES = [
    corpus_pipeline.run,
    queries.nearest_neighbours,
    queries.personal_data,
    queries.simhash_components,
    queries.packed_sequences,
    queries.archived_pages,
    queries.domain_mix,
    queries.exact_dedup,
    queries.balanced_shards,
    queries.document_languages,
    queries.line_dedup,
]


@contextmanager
def losing_workers(spark: SparkSession, pause: float = 1.0) -> Iterator[set[int]]:
    """Repeatedly report the only worker as lost to the scheduler, at most once per job. Yield the affected job IDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    affected_job_ids = set()
    stop_event = threading.Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        while not stop_event.wait(pause):
            active_job_ids = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "a loss made up for the test"
                )
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    injection_future.result()


def run_queries_concurrently(spark: SparkSession, sf_dir: str) -> dict[object, Future]:
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, sf_dir).toArrow(), query
            )
            for query in QUERIES
        }


@pytest.fixture(scope="module")
def undisturbed(spark, folders):
    return run_queries_concurrently(spark, folders["sf0.001"])


@pytest.fixture(scope="module")
def disturbed(spark, folders):
    with losing_workers(spark) as affected_job_ids:
        results = run_queries_concurrently(spark, folders["sf0.001"])
    assert len(affected_job_ids) >= len(QUERIES)
    return results


@pytest.mark.parametrize("query", QUERIES)
def test_shuffle_file_loss_does_not_change_results(query, undisturbed, disturbed):
    expected = collect_sorted_rows(undisturbed[query].result())
    assert expected
    assert_rows_equal(disturbed[query].result(), expected)
