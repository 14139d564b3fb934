"""Schemas for the racing service's seasons, weekly schedules and weather, in table column order."""

from __future__ import annotations

from gridledger.schemas.types import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    array_of,
    record,
)

SEASON = record(
    season_id=BIGINT,
    series_id=BIGINT,
    season_name=STRING,
    active=BOOLEAN,
    allowed_season_members=STRING,
    car_class_ids=array_of(BIGINT),
    car_switching=BOOLEAN,
    car_types=array_of(record(car_type=STRING)),
    caution_laps_do_not_count=BOOLEAN,
    complete=BOOLEAN,
    cross_license=BOOLEAN,
    distributed_matchmaking=BOOLEAN,
    driver_change_rule=BIGINT,
    driver_changes=BOOLEAN,
    drops=BIGINT,
    enable_pitlane_collisions=BOOLEAN,
    fixed_setup=BOOLEAN,
    green_white_checkered_limit=BIGINT,
    grid_by_class=BOOLEAN,
    hardcore_level=BIGINT,
    has_supersessions=BOOLEAN,
    ignore_license_for_practice=BOOLEAN,
    incident_limit=BIGINT,
    incident_warn_mode=BIGINT,
    incident_warn_param1=BIGINT,
    incident_warn_param2=BIGINT,
    is_heat_racing=BOOLEAN,
    license_group=BIGINT,
    license_group_types=array_of(record(license_group_type=BIGINT)),
    lucky_dog=BOOLEAN,
    max_team_drivers=BIGINT,
    max_weeks=BIGINT,
    min_team_drivers=BIGINT,
    multiclass=BOOLEAN,
    must_use_diff_tire_types_in_race=BOOLEAN,
    next_race_session=STRING,
    num_fast_tows=BIGINT,
    num_opt_laps=BIGINT,
    official=BOOLEAN,
    op_duration=BIGINT,
    open_practice_session_type_id=BIGINT,
    qualifier_must_start_race=BOOLEAN,
    race_week=BIGINT,
    race_week_to_make_divisions=BIGINT,
    reg_user_count=BIGINT,
    region_competition=BOOLEAN,
    restrict_by_member=BOOLEAN,
    restrict_to_car=BOOLEAN,
    restrict_viewing=BOOLEAN,
    schedule_description=STRING,
    season_quarter=BIGINT,
    season_short_name=STRING,
    season_year=BIGINT,
    send_to_open_practice=BOOLEAN,
    short_parade_lap=BOOLEAN,
    start_date=STRING,
    start_on_qual_tire=BOOLEAN,
    start_zone=BOOLEAN,
    track_types=array_of(record(track_type=STRING)),
    unsport_conduct_rule_mode=BIGINT,
)

RACE_TIMES = record(
    repeating=BOOLEAN,
    session_minutes=BIGINT,
    session_times=array_of(STRING),
    super_session=BOOLEAN,
)

WEEK = record(
    season_id=BIGINT,
    race_week_num=BIGINT,
    car_restrictions=array_of(STRING),
    category=STRING,
    category_id=BIGINT,
    enable_pitlane_collisions=BOOLEAN,
    full_course_cautions=BOOLEAN,
    practice_length=BIGINT,
    qual_attached=BOOLEAN,
    qualify_laps=BIGINT,
    qualify_length=BIGINT,
    race_lap_limit=BIGINT,
    race_time_descriptors=array_of(RACE_TIMES),
    race_time_limit=STRING,
    race_week_cars=array_of(
        record(car_id=BIGINT, car_name=STRING, car_name_abbreviated=STRING)
    ),
    restart_type=STRING,
    schedule_name=STRING,
    season_name=STRING,
    series_id=BIGINT,
    series_name=STRING,
    short_parade_lap=BOOLEAN,
    special_event_type=STRING,
    start_date=DATE,
    start_type=STRING,
    start_zone=BOOLEAN,
    track=record(
        category=STRING, category_id=BIGINT, track_id=BIGINT, track_name=STRING
    ),
    track_state=record(leave_marbles=BOOLEAN),
    warmup_length=BIGINT,
)

SCHEDULE_KEY = "key_series_season_schedule"
SCHEDULE = record(record(**{SCHEDULE_KEY: BIGINT}), WEEK)

WEATHER = record(
    temp_value=BIGINT, rel_humidity=BIGINT, wind_value=BIGINT, skies=BIGINT
)
WEATHER_SUMMARY = record(
    precip_chance=BIGINT, max_precip_rate=DOUBLE, temp_low=DOUBLE, temp_high=DOUBLE
)
FORECAST_OPTIONS = record(forecast_type=BIGINT, precipitation=BIGINT, wind_dir=BIGINT)
FORECAST_ENTRY = record(
    time_offset=BIGINT,
    air_temp=DOUBLE,
    precip_chance=BIGINT,
    precip_amount=DOUBLE,
    wind_speed=DOUBLE,
    affects_session=BOOLEAN,
)

# Raw JSON season document schemas. Each week's start date is still a string.
WEATHER_DOCUMENT = record(
    WEATHER,
    weather_summary=WEATHER_SUMMARY,
    forecast_options=FORECAST_OPTIONS,
    weather_url=STRING,
)
WEEK_DOCUMENT = record(WEEK, start_date=STRING, weather=WEATHER_DOCUMENT)
SEASON_DOCUMENT = record(SEASON, schedules=array_of(WEEK_DOCUMENT))

SEASON_FETCH = record(doc_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)
FORECAST = record(weather_url=STRING, entries=array_of(FORECAST_ENTRY))

# Related season columns that reports nest into structs. The history stores them flat.
SEASON_FIELD_GROUPS = {
    "team_rules": (
        "driver_change_rule",
        "driver_changes",
        "max_team_drivers",
        "min_team_drivers",
    ),
    "incident_warning": (
        "incident_warn_mode",
        "incident_warn_param1",
        "incident_warn_param2",
    ),
    "open_practice": (
        "op_duration",
        "open_practice_session_type_id",
        "send_to_open_practice",
    ),
    "restrictions": ("restrict_by_member", "restrict_to_car", "restrict_viewing"),
}
