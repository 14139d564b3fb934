"""Race result schemas for each layer: landed document, staged row, history and snapshot."""

from __future__ import annotations

from gridledger.schemas.types import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    SMALLINT,
    STRING,
    TIMESTAMP,
    record,
)

# Codes that the racing service uses in its results.
TEAM_CUST_ID = 0
UNRATED = -1
STARTING_RATING = 1350
RACE_SIMSESSION_TYPE = 6
MAIN_SIMSESSION_NUMBER = 0
RACE_EVENT_TYPE = 5
STILL_RUNNING = 0

# Maps each license category ID to its driver rating column.
RATING_COLUMNS = {
    1: "oval_rating",
    2: "road_rating",
    3: "dirt_oval_rating",
    4: "dirt_road_rating",
    5: "sports_car_rating",
    6: "formula_car_rating",
}

RESULT_KEY = ("subsession_id", "simsession_number", "simsession_type", "cust_id")
VERSION_KEY = (*RESULT_KEY, "loaddate")
DRIVER_ATTRIBUTES = ("display_name", "club_name", "country_code")

SIMSESSION = record(
    simsession_number=BIGINT,
    simsession_name=STRING,
    simsession_type=BIGINT,
    simsession_type_name=STRING,
)

# Per-entrant fields reported by the service, in history table column order.
ENTRY = record(
    cust_id=BIGINT,
    display_name=STRING,
    club_id=BIGINT,
    club_name=STRING,
    club_shortname=STRING,
    country_code=STRING,
    friend=BOOLEAN,
    ai=BOOLEAN,
    car_id=BIGINT,
    car_name=STRING,
    car_class_id=BIGINT,
    car_class_name=STRING,
    car_class_short_name=STRING,
    position=BIGINT,
    finish_position=BIGINT,
    finish_position_in_class=BIGINT,
    starting_position=BIGINT,
    starting_position_in_class=BIGINT,
    laps_complete=BIGINT,
    laps_lead=BIGINT,
    opt_laps_complete=BIGINT,
    incidents=BIGINT,
    interval=BIGINT,
    class_interval=BIGINT,
    reason_out=STRING,
    reason_out_id=BIGINT,
    weight_penalty_kg=BIGINT,
    average_lap=BIGINT,
    best_lap_num=BIGINT,
    best_lap_time=BIGINT,
    best_nlaps_num=BIGINT,
    best_nlaps_time=BIGINT,
    qual_lap_time=BIGINT,
    best_qual_lap_num=BIGINT,
    best_qual_lap_time=BIGINT,
    best_qual_lap_at=TIMESTAMP,
    champ_points=BIGINT,
    aggregate_champ_points=BIGINT,
    club_points=BIGINT,
    league_points=BIGINT,
    league_agg_points=BIGINT,
    drop_race=BOOLEAN,
    multiplier=BIGINT,
    oldi_rating=BIGINT,
    newi_rating=BIGINT,
    old_ttrating=BIGINT,
    new_ttrating=BIGINT,
    old_license_level=BIGINT,
    new_license_level=BIGINT,
    old_sub_level=BIGINT,
    new_sub_level=BIGINT,
    old_cpi=DOUBLE,
    new_cpi=DOUBLE,
    license_change_oval=BIGINT,
    license_change_road=BIGINT,
    watched=BOOLEAN,
    max_pct_fuel_fill=BIGINT,
)

# Present in every source entry but not stored in the history.
DIVISION = record(division=BIGINT, division_name=STRING)

STAGED_RESULT = record(record(subsession_id=BIGINT), SIMSESSION, ENTRY)
RESULT_HISTORY = record(STAGED_RESULT, loaddate=TIMESTAMP)
RESULT_BATCH = record(STAGED_RESULT, DIVISION, batch_at=TIMESTAMP)
FLAT_RESULT = record(record(file_id=BIGINT), STAGED_RESULT, DIVISION)

# Value columns of a result version: all columns except the key and the load date.
RESULT_VALUES = tuple(name for name in STAGED_RESULT.names if name not in RESULT_KEY)

# Reporting snapshot schema: the history columns with these type overrides.
RESULT_SNAPSHOT = record(
    RESULT_HISTORY,
    club_id=INT,
    friend=SMALLINT,
    ai=SMALLINT,
    car_id=INT,
    car_class_id=INT,
    position=INT,
    finish_position=INT,
    finish_position_in_class=INT,
    starting_position=INT,
    starting_position_in_class=INT,
    laps_complete=INT,
    laps_lead=INT,
    opt_laps_complete=INT,
    incidents=INT,
    interval=DOUBLE,
    class_interval=DOUBLE,
    reason_out_id=INT,
    weight_penalty_kg=DOUBLE,
    average_lap=DOUBLE,
    best_lap_num=INT,
    best_lap_time=DOUBLE,
    best_nlaps_num=INT,
    best_nlaps_time=DOUBLE,
    qual_lap_time=DOUBLE,
    best_qual_lap_num=INT,
    best_qual_lap_time=DOUBLE,
    champ_points=DOUBLE,
    aggregate_champ_points=DOUBLE,
    club_points=DOUBLE,
    league_points=DOUBLE,
    league_agg_points=DOUBLE,
    drop_race=SMALLINT,
    multiplier=DOUBLE,
    oldi_rating=INT,
    newi_rating=INT,
    old_ttrating=INT,
    new_ttrating=INT,
    old_license_level=INT,
    new_license_level=INT,
    old_sub_level=INT,
    new_sub_level=INT,
    license_change_oval=SMALLINT,
    license_change_road=SMALLINT,
    watched=SMALLINT,
    max_pct_fuel_fill=DOUBLE,
)

LANDED_FILE = record(file_id=BIGINT, path=STRING, landed_at=TIMESTAMP, body=STRING)

# Raw JSON result document schemas. Timestamps are still ISO 8601 strings.
DOCUMENT_HEADER = record(
    subsession_id=BIGINT,
    session_id=BIGINT,
    season_id=BIGINT,
    series_id=BIGINT,
    season_year=BIGINT,
    season_quarter=BIGINT,
    race_week_num=BIGINT,
    license_category_id=BIGINT,
    license_category=STRING,
    event_type=BIGINT,
    official_session=BOOLEAN,
    start_time=STRING,
    end_time=STRING,
    track=record(track_id=BIGINT, track_name=STRING),
)
DOCUMENT_ENTRY = record(ENTRY, DIVISION, best_qual_lap_at=STRING)
TEAM_MEMBER = record(
    cust_id=BIGINT, display_name=STRING, laps_complete=BIGINT, incidents=BIGINT
)

# Related result columns that reports nest into structs. Tables store them flat.
RESULT_GROUPS = {
    "affiliation": ("club_id", "club_name", "club_shortname", "country_code"),
    "car_class": ("car_class_id", "car_class_name", "car_class_short_name"),
    "best_laps": ("best_lap_num", "best_lap_time", "best_nlaps_num", "best_nlaps_time"),
    "qual_laps": ("qual_lap_time", "best_qual_lap_num", "best_qual_lap_time"),
    "scoring": ("league_points", "league_agg_points", "drop_race", "multiplier"),
    "license_levels": (
        "old_license_level",
        "new_license_level",
        "old_sub_level",
        "new_sub_level",
    ),
}
