"""Shared business rules for the racing service's data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.clock import EPOCH, HOUR, hour_start, add_duration
from gridledger.schemas.results import (
    MAIN_SIMSESSION_NUMBER,
    RACE_EVENT_TYPE,
    RACE_SIMSESSION_TYPE,
    STILL_RUNNING,
    TEAM_CUST_ID,
    UNRATED,
)

RATING_BAND_WIDTH = 50


def is_driver() -> Column:
    """Return whether a result belongs to a driver. All teams share one placeholder id."""
    return F.expr(f"cust_id <> {TEAM_CUST_ID}")


def is_main_race() -> Column:
    """Return whether a result is from the main race rather than practice, qualifying or a heat."""
    return F.expr(
        f"simsession_type = {RACE_SIMSESSION_TYPE} AND simsession_number = {MAIN_SIMSESSION_NUMBER}"
    )


def is_race_event() -> Column:
    """Return whether a session header describes a race event."""
    return F.expr(f"event_type = {RACE_EVENT_TYPE}")


def is_rated(rating_col: str = "newi_rating") -> Column:
    """Return whether a rating differs from the ``UNRATED`` sentinel, or null for a null rating."""
    return F.expr(f"{rating_col} <> {UNRATED}")


def has_retired() -> Column:
    """Return whether the entrant retired before the finish, or null if no reason was reported."""
    return F.expr(f"reason_out_id <> {STILL_RUNNING}")


def is_published_late(origin: datetime = EPOCH) -> Column:
    """Return whether a session was published after its hourly window, so the fetch missed it."""
    return F.col("published_at") > add_duration(hour_start("end_time", origin), HOUR)


def rating_band(
    rating_col: str = "newi_rating", width: int = RATING_BAND_WIDTH
) -> Column:
    """Return the lower bound of the rating's band. Negative values also round down."""
    return F.expr(f"{rating_col} - pmod({rating_col}, {width})")
