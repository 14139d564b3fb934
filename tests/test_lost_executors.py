"""Tests that jobs return the same rows when shuffle output and cached blocks are lost mid-run."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from gridledger.plans.analytics import teams, teams_sql
from gridledger.plans.ingest import loading, loading_sql
from gridledger.plans.warehouse import reporting, reporting_sql
from gridledger.streaming import activity, activity_sql
from tests.support import assert_same_rows, run_sql

# One job per source of intermediate state: sampled ranges, caching, iteration and streaming.
JOBS = [
    (reporting.rating_distribution, reporting_sql.RATING_DISTRIBUTION),
    (loading.ingest_result_files, loading_sql.INGEST_RESULT_FILES),
    (teams.teammate_networks, teams_sql.TEAMMATE_NETWORKS),
    (
        activity.stream_match_results_to_sessions,
        activity_sql.STREAM_MATCH_RESULTS_TO_SESSIONS,
    ),
]


def simulate_executor_loss(spark):
    """Drop the only executor's shuffle output and cached RDDs, as happens on executor loss."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.mark.parametrize(
    ("query", "sql"), JOBS, ids=[query.__name__ for query, _ in JOBS]
)
def test_job_recovers_from_executor_loss(crowded_spark, rough_dir, query, sql):
    tracker = crowded_spark.sparkContext.statusTracker()
    seen_stage_ids, loss_count = set(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(crowded_spark, rough_dir).toArrow())
        while not wait([future], timeout=0.005).done:
            seen_stage_ids.update(tracker.getActiveStageIds())
            # Allow progressively more stages between losses so the job can always recover.
            if len(seen_stage_ids) >= (loss_count + 2) ** 2:
                simulate_executor_loss(crowded_spark)
                loss_count += 1
    assert loss_count
    assert_same_rows(future.result(), run_sql(rough_dir, sql))
