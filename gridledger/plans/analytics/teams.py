"""Team and crew analytics, read from result files because the history uses one id for all teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.racing import is_main_race
from gridledger.operators.components import connected_components
from gridledger.operators.joins import join_null_safe
from gridledger.operators.latest import last_value
from gridledger.operators.pairs import count_cooccurring_members
from gridledger.plans.ingest.documents import (
    build_document_schema,
    explode_entries,
    get_latest_documents,
    read_documents,
)
from gridledger.schemas.results import ENTRY, TEAM_CUST_ID
from gridledger.schemas.types import BIGINT, array_of, only, record
from gridledger.session import run_concurrently
from gridledger.sources.inputs import Inputs, read_input
from gridledger.sources.scratch import stage

_CREW_SCHEMA = record(driver_results=array_of(record(cust_id=BIGINT)))
_CREW_IDS_SQL = (
    f"array_distinct(filter(driver_results.cust_id, id -> id <> {TEAM_CUST_ID}))"
)


def compute_team_totals(result_files: DataFrame) -> DataFrame:
    """Compute each team's main race totals and latest name from each session's latest document."""
    result_schema = only(
        ENTRY, "display_name", "finish_position", "laps_complete", "incidents"
    )
    team_schema = record(result_schema, _CREW_SCHEMA, team_id=BIGINT)
    entries = explode_entries(
        get_latest_documents(
            read_documents(result_files, build_document_schema(team_schema))
        )
    )
    starts = stage(
        entries.where(is_main_race() & F.col("team_id").isNotNull()).selectExpr(
            "team_id", "subsession_id", *result_schema.names, f"{_CREW_IDS_SQL} AS crew"
        )
    )
    totals = starts.groupBy("team_id").agg(
        last_value("display_name", ["subsession_id", "display_name"]).alias(
            "team_name"
        ),
        F.count("*").alias("starts"),
        F.expr("count_if(finish_position = 0) AS wins"),
        F.expr("count_if(finish_position BETWEEN 0 AND 2) AS podiums"),
        F.expr("sum(coalesce(laps_complete, 0)) AS laps"),
        F.expr("sum(coalesce(incidents, 0)) AS incidents"),
    )
    members = starts.select("team_id", F.explode_outer("crew").alias("cust_id"))
    driver_counts = members.groupBy("team_id").agg(
        F.count_distinct("cust_id").alias("drivers")
    )
    return totals.join(driver_counts, "team_id")


def extract_team_crews(result_files: DataFrame) -> DataFrame:
    """Extract distinct sets of drivers sharing a team car, one row per ``group`` and ``member``."""
    return (
        explode_entries(
            read_documents(result_files, build_document_schema(_CREW_SCHEMA, record()))
        )
        .selectExpr(f"sort_array({_CREW_IDS_SQL}) AS crew")
        .selectExpr("unhex(sha2(to_json(crew), 256)) AS group", "crew")
        .selectExpr("group", "explode(crew) AS member")
        .distinct()
    )


def compute_crew_networks(crews: DataFrame) -> DataFrame:
    """Compute each driver's connected component, its size and their direct teammate count."""
    crews = stage(crews)
    # Linking each member to one anchor per crew gives the same components as linking all pairs.
    anchors = crews.groupBy("group").agg(F.min("member").alias("anchor"))
    edges = join_null_safe(crews, anchors, ["group"])
    components, teammate_counts = run_concurrently(
        crews.sparkSession,
        lambda: connected_components(edges, "member", "anchor"),
        lambda: stage(count_cooccurring_members(crews)),
    )
    non_root_counts = components.groupBy(F.col("component").alias("network_id")).count()
    drivers = teammate_counts.join(
        components, F.expr("member = node"), "left"
    ).selectExpr(
        "member AS cust_id", "coalesce(component, member) AS network_id", "companions"
    )
    return join_null_safe(drivers, non_root_counts, ["network_id"], "left").selectExpr(
        "cust_id",
        "network_id",
        "coalesce(count, 0) + 1 AS network_size",
        "companions AS teammates",
    )


def team_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each team's starts, wins, podiums, laps, incidents and driver count.

    A renamed team uses the name from its highest ``subsession_id``.
    """
    return compute_team_totals(read_input(spark, inputs, "result_files"))


def teammate_networks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the networks (connected components) of drivers linked by sharing a team car.

    One row per driver. ``network_id`` is the smallest driver id in the network.
    """
    return compute_crew_networks(
        extract_team_crews(read_input(spark, inputs, "result_files"))
    )
