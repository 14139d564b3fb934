"""DuckDB batch queries equivalent to the final output of the ``results`` streaming jobs."""

from gridledger.plans.ingest.documents_sql import FLAT_RESULTS
from gridledger.plans.ingest.loading_sql import (
    STAGED_BATCHES,
    staged_results_sql,
    unseen,
)
from gridledger.plans.views_sql import NESTED_RESULT_COLUMNS, latest_per_key_sql

HOURLY_INCREMENTAL_LOAD = f"SELECT {NESTED_RESULT_COLUMNS} FROM {unseen(staged_results_sql(FLAT_RESULTS, 'landed_at'))}"

STREAM_SNAPSHOT_REFRESH = f"""
WITH extended AS (FROM result_history UNION ALL BY NAME FROM {unseen(STAGED_BATCHES)})
SELECT {NESTED_RESULT_COLUMNS} FROM {latest_per_key_sql("extended")}"""
