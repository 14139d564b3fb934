"""Car and track catalog schemas, with the racing service's fields in table column order."""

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

CAR = record(
    car_id=BIGINT,
    car_name=STRING,
    car_name_abbreviated=STRING,
    ai_enabled=BOOLEAN,
    allow_number_colors=BOOLEAN,
    allow_number_font=BOOLEAN,
    allow_sponsor1=BOOLEAN,
    allow_sponsor2=BOOLEAN,
    allow_wheel_color=BOOLEAN,
    award_exempt=BOOLEAN,
    car_dirpath=STRING,
    car_types=array_of(record(car_type=STRING)),
    car_weight=BIGINT,
    categories=array_of(STRING),
    created=STRING,
    first_sale=STRING,
    forum_url=STRING,
    free_with_subscription=BOOLEAN,
    has_headlights=BOOLEAN,
    has_multiple_dry_tire_types=BOOLEAN,
    has_rain_capable_tire_types=BOOLEAN,
    hp=BIGINT,
    is_ps_purchasable=BOOLEAN,
    max_power_adjust_pct=BIGINT,
    max_weight_penalty_kg=BIGINT,
    min_power_adjust_pct=BIGINT,
    package_id=BIGINT,
    patterns=BIGINT,
    price=DOUBLE,
    price_display=STRING,
    rain_enabled=BOOLEAN,
    retired=BOOLEAN,
    search_filters=STRING,
    sku=BIGINT,
    car_rules=array_of(record(rule_category=STRING, text=STRING)),
    detail_copy=STRING,
    detail_screen_shot_images=STRING,
    detail_techspecs_copy=STRING,
    folder=STRING,
    gallery_images=STRING,
    gallery_prefix=STRING,
    group_image=STRING,
    group_name=STRING,
    large_image=STRING,
    logo=STRING,
    small_image=STRING,
    sponsor_logo=STRING,
    template_path=STRING,
    car_make=STRING,
    car_model=STRING,
    site_url=STRING,
)

MAP_LAYER_NAMES = (
    "active",
    "background",
    "inactive",
    "pitroad",
    "start-finish",
    "turns",
)
MAP_LAYERS = record(**dict.fromkeys(MAP_LAYER_NAMES, STRING))

TRACK = record(
    track_id=BIGINT,
    track_name=STRING,
    ai_enabled=BOOLEAN,
    allow_pitlane_collisions=BOOLEAN,
    allow_rolling_start=BOOLEAN,
    allow_standing_start=BOOLEAN,
    award_exempt=BOOLEAN,
    category=STRING,
    category_id=BIGINT,
    closes=DATE,
    config_name=STRING,
    corners_per_lap=BIGINT,
    created=STRING,
    first_sale=STRING,
    free_with_subscription=BOOLEAN,
    fully_lit=BOOLEAN,
    grid_stalls=BIGINT,
    has_opt_path=BOOLEAN,
    has_short_parade_lap=BOOLEAN,
    has_start_zone=BOOLEAN,
    has_svg_map=BOOLEAN,
    is_dirt=BOOLEAN,
    is_oval=BOOLEAN,
    is_ps_purchasable=BOOLEAN,
    lap_scoring=BIGINT,
    latitude=DOUBLE,
    location=STRING,
    longitude=DOUBLE,
    max_cars=BIGINT,
    night_lighting=BOOLEAN,
    nominal_lap_time=DOUBLE,
    number_pitstalls=BIGINT,
    opens=DATE,
    package_id=BIGINT,
    pit_road_speed_limit=BIGINT,
    price=DOUBLE,
    price_display=STRING,
    priority=BIGINT,
    purchasable=BOOLEAN,
    qualify_laps=BIGINT,
    rain_enabled=BOOLEAN,
    restart_on_left=BOOLEAN,
    retired=BOOLEAN,
    search_filters=STRING,
    site_url=STRING,
    sku=BIGINT,
    solo_laps=BIGINT,
    start_on_left=BOOLEAN,
    supports_grip_compound=BOOLEAN,
    tech_track=BOOLEAN,
    time_zone=STRING,
    track_config_length=DOUBLE,
    track_dirpath=STRING,
    track_types=array_of(record(track_type=STRING)),
    coordinates=STRING,
    detail_copy=STRING,
    detail_techspecs_copy=STRING,
    detail_video=STRING,
    folder=STRING,
    gallery_images=STRING,
    gallery_prefix=STRING,
    large_image=STRING,
    logo=STRING,
    north=STRING,
    num_svg_images=BIGINT,
    small_image=STRING,
    track_map=STRING,
    track_map_layers=MAP_LAYERS,
    banking=STRING,
)

CAR_FETCH = record(CAR, fetched_at=TIMESTAMP, cache_age=BIGINT)
TRACK_FETCH = record(
    TRACK, opens=STRING, closes=STRING, fetched_at=TIMESTAMP, cache_age=BIGINT
)

# Related track columns that reports nest into structs. The history stores them as flat columns.
TRACK_GROUPS = {
    "shop": ("first_sale", "package_id", "price_display", "purchasable", "sku"),
    "capacity": ("grid_stalls", "max_cars", "number_pitstalls"),
    "lap_rules": ("lap_scoring", "qualify_laps", "solo_laps"),
    "place": ("location", "time_zone", "coordinates", "north"),
    "details": ("site_url", "detail_copy", "detail_techspecs_copy", "detail_video"),
    "artwork": ("folder", "large_image", "logo", "small_image", "track_map"),
}
