"""DuckDB SQL equivalents of the queries in ``details``."""

LATEST_CHARTS = """(
    FROM lap_charts QUALIFY row_number() OVER (
        PARTITION BY subsession_id ORDER BY fetched_at DESC, chart_id DESC) = 1)"""

CHART_ENTRIES = f"""(
    SELECT subsession_id, fetched_at, entry_index, lap.*
    FROM (
        SELECT subsession_id, fetched_at, unnest(laps) AS lap,
            generate_subscripts(laps, 1) - 1 AS entry_index
        FROM {LATEST_CHARTS}))"""

LAPS = f"""(
    FROM {CHART_ENTRIES} WHERE group_id IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subsession_id, group_id, lap_number ORDER BY entry_index) = 1)"""

LOAD_LAP_CHARTS = f"""
SELECT subsession_id, group_id, lap_number, cust_id, lap_time, session_time, lap_position,
    incident, lap_events, fetched_at
FROM {LAPS}"""

LOAD_EVENT_LOGS = """
SELECT *, event_seq - 1 - lag(event_seq, 1, 0) OVER (
    PARTITION BY subsession_id, simsession_number ORDER BY event_seq) AS missing_before
FROM (SELECT DISTINCT * FROM event_logs)"""
