"""DuckDB SQL equivalents of the queries in ``reporting``."""

from gridledger.plans.ingest.loading_sql import NEW_FROM_FILES
from gridledger.plans.views_sql import (
    CURRENT_RESULTS,
    HEADERS,
    NESTED_RESULT_COLUMNS,
    latest_per_key_sql,
)
from gridledger.schemas.results import RATING_COLUMNS, RESULT_KEY, RESULT_SNAPSHOT
from gridledger.schemas.types import (
    DOUBLE,
    INT,
    SMALLINT,
    STRING,
    TIMESTAMP,
    drop_fields,
)

_SNAPSHOT_CASTS = {
    STRING: "coalesce({0}, '')",
    INT: "coalesce(try_cast({0} AS INTEGER), 0)",
    SMALLINT: "coalesce(try_cast({0} AS UTINYINT), 0)::SMALLINT",
    DOUBLE: "coalesce({0}::DOUBLE, 0)",
    TIMESTAMP: "coalesce(date_trunc('second', {0}), to_timestamp(0))",
}
_SNAPSHOT_COLUMNS = ", ".join(
    f"""{_SNAPSHOT_CASTS[column.dataType].format(f'"{column.name}"')} AS "{column.name}" """
    for column in drop_fields(RESULT_SNAPSHOT, *RESULT_KEY)
)
_RATINGS = ", ".join(RATING_COLUMNS.values())


def _serving_table_sql(history: str) -> str:
    return f"(FROM {latest_per_key_sql(history)} JOIN {HEADERS} USING (subsession_id))"


def last_sessions_sql(history: str) -> str:
    """Return SQL for each driver's latest result row in each category."""
    return f"""(
        FROM {history} LEFT JOIN {HEADERS} USING (subsession_id) WHERE cust_id <> 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY cust_id, license_category
            ORDER BY end_time DESC NULLS LAST, loaddate DESC, subsession_id DESC,
                simsession_number DESC NULLS LAST, newi_rating DESC NULLS LAST,
                display_name DESC NULLS LAST))"""


def ratings_by_name_sql(history: str) -> str:
    """Return SQL that pivots the six category ratings per driver and display name."""
    pivot_cols = ", ".join(
        f"coalesce(max(newi_rating) FILTER (license_category_id = {category_id}), 1350) AS {name}"
        for category_id, name in RATING_COLUMNS.items()
    )
    return f"(SELECT cust_id, display_name, {pivot_cols} FROM {last_sessions_sql(history)} GROUP BY ALL)"


def _drivers_sql(history: str) -> str:
    return f"""(
        SELECT DISTINCT cust_id, coalesce(c.display_name, '') AS display_name,
            coalesce(club_name, '') AS club_name, coalesce(country_code, '') AS country_code,
            {_RATINGS}
        FROM {latest_per_key_sql(history)} c JOIN {ratings_by_name_sql(history)} USING (cust_id))"""


def closing_races_sql(history: str) -> str:
    """Return SQL for the rated races that match a driver's latest start time in any season."""
    return f"""(
        WITH served AS {_serving_table_sql(history)},
        closings AS (
            SELECT cust_id, max(start_time) AS start_time FROM served
            GROUP BY cust_id, license_category, season_year, season_quarter)
        SELECT cust_id, license_category, season_year, season_quarter, newi_rating, subsession_id
        FROM served JOIN closings USING (cust_id, start_time)
        WHERE simsession_type = 6 AND simsession_number = 0 AND newi_rating <> -1)"""


def _distribution_sql(history: str) -> str:
    return f"""(
        WITH ranked AS MATERIALIZED (
            SELECT * EXCLUDE (subsession_id),
                (floor(newi_rating / 50) * 50)::BIGINT AS irating_group,
                count(*) OVER () AS total_count, row_number() OVER season AS row_num
            FROM {closing_races_sql(history)}
            WINDOW season AS (
                PARTITION BY license_category, season_year, season_quarter
                ORDER BY newi_rating DESC, cust_id)),
        year_before AS (
            SELECT cust_id, license_category, season_year + 1 AS season_year, season_quarter,
                newi_rating AS prior_year_rating, irating_group AS prior_year_irating_group,
                row_num AS prior_year_row_num
            FROM ranked)
        FROM ranked NATURAL LEFT JOIN year_before)"""


def reporting_tables_sql(history: str) -> dict[str, str]:
    """Map each reporting table name to the SQL that selects its source rows from ``history``."""
    return {
        "results_snapshot": latest_per_key_sql(history),
        "serve_results": _serving_table_sql(history),
        "dim_drivers": _drivers_sql(history),
        "rating_distribution": _distribution_sql(history),
    }


RESULTS_SNAPSHOT = f"""
SELECT {NESTED_RESULT_COLUMNS} FROM (SELECT * REPLACE ({_SNAPSHOT_COLUMNS}) FROM {CURRENT_RESULTS})"""

SERVE_RESULTS = f"""
SELECT {NESTED_RESULT_COLUMNS}, start_time, end_time,
    struct_pack(license_category_id, license_category) AS category,
    struct_pack(series_id, season_id, season_year, season_quarter, race_week_num) AS season,
    track_id
FROM {_serving_table_sql("result_history")}"""

DIM_DRIVERS = f"FROM {_drivers_sql('result_history')}"

RATING_DISTRIBUTION = f"FROM {_distribution_sql('result_history')}"

_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        count(DISTINCT nullif(cust_id, 0)) AS drivers,
        coalesce(sum({rating_expr}), 0)::BIGINT AS rating_sum
    FROM {relation}"""
    for name, relation, rating_expr in [
        ("result_history", "extended", "newi_rating"),
        (
            "results_snapshot",
            latest_per_key_sql("extended"),
            "try_cast(newi_rating AS INTEGER)",
        ),
        ("serve_results", _serving_table_sql("extended"), "newi_rating"),
        ("dim_drivers", _drivers_sql("extended"), f"list_sum([{_RATINGS}])"),
        ("rating_distribution", _distribution_sql("extended"), "newi_rating"),
    ]
)

REFRESH_REPORTING_TABLES = f"""
WITH extended AS MATERIALIZED (FROM result_history UNION ALL BY NAME FROM {NEW_FROM_FILES})
{_TOTALS}"""

_TEST_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{name}' AS test_name, count(*) AS checked, count(*) FILTER ({failure_condition}) AS failures
    FROM {relation}"""
    for name, relation, failure_condition in [
        ("name_filled", "drivers", "display_name = ''"),
        ("club_filled", "drivers", "club_name = ''"),
        ("country_filled", "drivers", "country_code = ''"),
        ("ratings_known", "drivers", f"least({_RATINGS}) < 0"),
        ("cust_id_unique", "ids", "copies > 1"),
        (
            "cust_id_in_history",
            "ids",
            "cust_id NOT IN (SELECT cust_id FROM result_history)",
        ),
        ("history_covered", "people", "cust_id NOT IN (SELECT cust_id FROM ids)"),
    ]
)

BUILD_AND_TEST_DRIVERS = f"""
WITH drivers AS MATERIALIZED {_drivers_sql("result_history")},
ids AS (SELECT cust_id, count(*) AS copies FROM drivers GROUP BY ALL),
people AS (SELECT DISTINCT cust_id FROM result_history WHERE cust_id <> 0)
SELECT *, failures = 0 AS passed FROM ({_TEST_OUTCOMES})"""
