"""Schemas for the racing service's session headers, lap charts and event logs."""

from __future__ import annotations

from gridledger.schemas.types import (
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    array_of,
    record,
)

SESSION_HEADER = record(
    subsession_id=BIGINT,
    session_id=BIGINT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    published_at=TIMESTAMP,
    license_category_id=BIGINT,
    license_category=STRING,
    series_id=BIGINT,
    series_name=STRING,
    season_id=BIGINT,
    season_year=BIGINT,
    season_quarter=BIGINT,
    race_week_num=BIGINT,
    event_type=BIGINT,
    event_type_name=STRING,
    official_session=BOOLEAN,
    track_id=BIGINT,
    num_drivers=BIGINT,
)

# Ratings are compared within one license category and one quarterly season.
CATEGORY_SEASON_COLUMNS = ("license_category", "season_year", "season_quarter")

LAP = record(
    group_id=BIGINT,
    cust_id=BIGINT,
    lap_number=BIGINT,
    lap_time=BIGINT,
    session_time=BIGINT,
    lap_position=BIGINT,
    incident=BOOLEAN,
    lap_events=array_of(STRING),
)
LAP_CHART = record(
    chart_id=BIGINT, subsession_id=BIGINT, fetched_at=TIMESTAMP, laps=array_of(LAP)
)

LOG_EVENT = record(
    subsession_id=BIGINT,
    simsession_number=BIGINT,
    event_seq=BIGINT,
    session_time=BIGINT,
    event_code=BIGINT,
    group_id=BIGINT,
    cust_id=BIGINT,
    description=STRING,
    message=STRING,
)
