"""DuckDB SQL equivalents of the queries in ``loading``."""

from gridledger.plans.ingest.documents_sql import (
    FLAT_RESULTS,
    LATEST_DOCUMENTS,
    flat_results_sql,
)
from gridledger.plans.views_sql import (
    DATA_COLUMNS,
    HEADERS,
    NESTED_RESULT_COLUMNS,
    null_safe_equals_sql,
)
from gridledger.schemas.results import STAGED_RESULT

RUN_TIME = "TIMESTAMPTZ '2025-01-06 00:00:00+00'"


def staged_results_sql(source: str, loaddate: str) -> str:
    """Build a subquery that conforms flat rows to the history schema."""
    return f"""(
        SELECT {DATA_COLUMNS}, {loaddate} AS loaddate
        FROM (SELECT * REPLACE (coalesce(cust_id, 0) AS cust_id) FROM {source})
        WHERE subsession_id IS NOT NULL)"""


def unseen(source: str) -> str:
    """Build a subquery of distinct staged rows not in history, with their earliest load date."""
    return f"""(
        SELECT {DATA_COLUMNS}, min(loaddate) AS loaddate
        FROM {source} s ANTI JOIN result_history h ON {null_safe_equals_sql("s", "h", STAGED_RESULT.names)}
        GROUP BY ALL)"""


STAGED_BATCHES = staged_results_sql("result_batches", "batch_at")
NEW_FROM_FILES = unseen(staged_results_sql(FLAT_RESULTS, RUN_TIME))

LOAD_RESULT_BATCHES = f"SELECT {NESTED_RESULT_COLUMNS} FROM {unseen(STAGED_BATCHES)}"

INGEST_RESULT_FILES = f"SELECT {NESTED_RESULT_COLUMNS} FROM {NEW_FROM_FILES}"

APPEND_DELTA_KEEP_DUPLICATES = f"""
SELECT {NESTED_RESULT_COLUMNS} FROM (
    SELECT *, {RUN_TIME} AS loaddate FROM (
        SELECT {DATA_COLUMNS} FROM {STAGED_BATCHES}
        EXCEPT ALL
        SELECT {DATA_COLUMNS} FROM result_history))"""

REPAIR_MISSING_SESSIONS = f"""
SELECT subsession_id, end_time, count(loaddate) AS appended_rows, appended_rows > 0 AS repaired
FROM {HEADERS}
ANTI JOIN result_history USING (subsession_id)
LEFT JOIN {unseen(staged_results_sql(flat_results_sql(LATEST_DOCUMENTS), RUN_TIME))} USING (subsession_id)
GROUP BY subsession_id, end_time"""
