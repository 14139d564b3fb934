"""DuckDB SQL equivalents of the queries in ``versions``."""

from gridledger.plans.ingest.loading_sql import STAGED_BATCHES
from gridledger.plans.views_sql import (
    CURRENT_RESULTS,
    KEY,
    NESTED_RESULT_COLUMNS,
    latest_per_key_sql,
    names,
    null_safe_equals_sql,
    utc_month_sql,
)
from gridledger.schemas.results import (
    RESULT_HISTORY,
    RESULT_KEY,
    RESULT_VALUES,
    STAGED_RESULT,
)
from gridledger.schemas.types import DOUBLE, TIMESTAMP

_MID_2024 = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
VERSIONS = latest_per_key_sql("result_history", f"{KEY}, loaddate")

SNAPSHOT_AS_OF = f"""
SELECT {NESTED_RESULT_COLUMNS},
    EXISTS (
        FROM result_history h WHERE {null_safe_equals_sql("h", "k", RESULT_KEY)} AND h.loaddate > {_MID_2024}
    ) AS superseded
FROM {latest_per_key_sql(f"(FROM result_history WHERE loaddate <= {_MID_2024})")} k"""

RESULT_VERSION_INTERVALS = f"""
SELECT {KEY}, row_number() OVER loads AS version, loaddate AS valid_from,
    lead(loaddate) OVER loads AS valid_to, valid_to IS NULL AS is_current,
    display_name, finish_position, incidents, champ_points, newi_rating
FROM {VERSIONS}
WINDOW loads AS (PARTITION BY {KEY} ORDER BY loaddate)"""

_TEXT_CASTS = {
    DOUBLE: "replace(printf('%.6f', {0}), 'nan', 'NaN')",
    TIMESTAMP: "epoch_us({0})::TEXT",
}
_TEXT_COLUMNS = ", ".join(
    _TEXT_CASTS.get(RESULT_HISTORY[name].dataType, "{0}::TEXT").format(f'"{name}"')
    for name in RESULT_VALUES
)

RESULT_AMENDMENTS = f"""
SELECT {KEY}, loaddate, column_name, lag(new_value) OVER loads AS old_value, new_value
FROM (
    SELECT {KEY}, loaddate, unnest({list(RESULT_VALUES)}) AS column_name,
        unnest([{_TEXT_COLUMNS}]) AS new_value
    FROM {VERSIONS} WHERE cust_id <> 0)
WINDOW loads AS (PARTITION BY {KEY}, column_name ORDER BY loaddate)
QUALIFY row_number() OVER loads > 1 AND old_value IS DISTINCT FROM new_value"""

LOST_REVERTS = f"""
SELECT {names(RESULT_KEY, "s.")}, s.loaddate AS batch_at, max(h.loaddate) AS reverted_to,
    c.loaddate AS current_loaddate
FROM {latest_per_key_sql(STAGED_BATCHES)} s
JOIN result_history h ON {null_safe_equals_sql("s", "h", STAGED_RESULT.names)}
JOIN {CURRENT_RESULTS} c ON {null_safe_equals_sql("s", "c", RESULT_KEY)}
WHERE s.cust_id <> 0 AND NOT ({null_safe_equals_sql("s", "c", RESULT_VALUES)})
GROUP BY ALL"""

UPSERT_SNAPSHOT = f"""
WITH target AS {CURRENT_RESULTS},
changes AS MATERIALIZED (
    SELECT s.*, CASE WHEN t.loaddate IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM {latest_per_key_sql(STAGED_BATCHES)} s LEFT JOIN target t ON {null_safe_equals_sql("s", "t", RESULT_KEY)}
    WHERE t.loaddate IS NULL
        OR (s.loaddate >= t.loaddate AND NOT ({null_safe_equals_sql("s", "t", RESULT_VALUES)})))
SELECT {NESTED_RESULT_COLUMNS}, action FROM (
    FROM changes
    UNION ALL BY NAME
    SELECT *, 'keep' AS action FROM target t ANTI JOIN changes c ON {null_safe_equals_sql("t", "c", RESULT_KEY)})"""

COMPACT_HISTORY = f"""
SELECT {utc_month_sql("loaddate")} AS load_month, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, count(DISTINCT subsession_id) AS sessions,
    min(subsession_id) AS min_subsession_id, max(subsession_id) AS max_subsession_id
FROM (SELECT *, count(*) AS copies FROM result_history GROUP BY ALL)
GROUP BY ALL"""

PUBLISH_WITH_ROLLBACK = " UNION ALL ".join(
    f"""SELECT {stage}::BIGINT AS stage, count(DISTINCT ({KEY})) AS row_count,
        count(DISTINCT subsession_id) AS sessions, max(loaddate) AS latest_loaddate
    FROM result_history WHERE {stage} IN (2, 3) OR loaddate < {_MID_2024}"""
    for stage in (1, 2, 3, 4)
)
