"""DuckDB SQL equivalent of the query in ``retention``."""

from gridledger.plans.warehouse.reporting_sql import reporting_tables_sql

_HISTORIES = [
    "(FROM result_history WHERE loaddate < TIMESTAMPTZ '2024-01-01 00:00:00+00')",
    "(FROM result_history WHERE loaddate < TIMESTAMPTZ '2024-07-01 00:00:00+00')",
    "result_history",
]

_PUBLISHED = " UNION ALL ".join(
    f"SELECT {run}::BIGINT AS run, '{name}' AS table_name, count(*) AS live_rows FROM {relation}"
    for run, history in enumerate(_HISTORIES, 1)
    for name, relation in reporting_tables_sql(history).items()
)

EXPIRE_REPLACED_TABLES = f"""
SELECT run, table_name, live_rows,
    live_rows + if(keeps_previous, one_before, 0) AS stored_rows,
    if(keeps_previous, two_before, one_before) AS freed_rows
FROM (
    SELECT *, table_name = 'results_snapshot' AS keeps_previous,
        lag(live_rows, 1, 0) OVER runs AS one_before, lag(live_rows, 2, 0) OVER runs AS two_before
    FROM ({_PUBLISHED}) WINDOW runs AS (PARTITION BY table_name ORDER BY run))"""
