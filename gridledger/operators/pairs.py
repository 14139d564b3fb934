"""Pairwise operations within groups that avoid processing a large group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.joins import join_null_safe
from gridledger.operators.skew import get_shuffle_partitions
from gridledger.sources.scratch import stage

# Session config: maximum number of group members compared with each other in one tile.
TILE_SETTING = "spark.gridledger.maxMembersPerTile"
DEFAULT_TILE = 256

TILE_KEY = ["group", "tile_a", "tile_b"]


def get_tile_size(df: DataFrame) -> int:
    """Return the configured tile size, above which a group is considered skewed."""
    return int(df.sparkSession.conf.get(TILE_SETTING, str(DEFAULT_TILE)))


def with_group_size(members: DataFrame) -> DataFrame:
    """Add a ``size`` column with the row count of each ``group``."""
    sizes_df = members.groupBy("group").agg(F.count("*").alias("size"))
    return join_null_safe(members, sizes_df, ["group"])


def _assign_tiles(
    left: DataFrame, right: DataFrame, few: str = "size"
) -> tuple[DataFrame, DataFrame]:
    """Tile both sides as structs ``a`` and ``b`` so a ``TILE_KEY`` join yields each pair once.

    Both sides need the group's left-side count in the column named by ``few`` and its right-side
    count in ``size``. Large groups are split into tiles, and each tile pair gets its own join key.
    """

    def tile_sql(count_col: str, use_hash: bool, alias: str) -> str:
        num_tiles = f"ceil({count_col} / {get_tile_size(left)})"
        hashed_tile = f"pmod(xxhash64(member), {num_tiles})"
        all_tiles = f"explode(sequence(0, {num_tiles} - 1))"
        return f"{hashed_tile if use_hash else all_tiles} AS {alias}"

    left_exprs = (
        "struct(*) AS a",
        tile_sql(few, True, "tile_a"),
        tile_sql("size", False, "tile_b"),
    )
    right_exprs = (
        "struct(*) AS b",
        tile_sql(few, False, "tile_a"),
        tile_sql("size", True, "tile_b"),
    )
    return left.selectExpr("group", *left_exprs), right.selectExpr(
        "group", *right_exprs
    )


def tiled_pairs(members: DataFrame) -> DataFrame:
    """Return each pair in a ``group`` as structs ``a`` and ``b``, with ``a.member < b.member``.

    Use this when the output itself consists of pairs. Rows must include their group's ``size``.
    """
    left, right = _assign_tiles(members, members)
    return (
        left.join(right, TILE_KEY)
        .where("a.member < b.member")
        .select("group", "a", "b")
    )


def head_to_head_records(members: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of members that shares at least two groups.

    Rows must have ``group``, ``member`` and ``place`` columns. Two members who share two groups
    also share one that is the largest group of neither. A member's largest group can therefore be
    excluded from pairing if it is skewed, and looked up only for pairs found in other groups. A
    single very large group then generates no pairs, and no qualifying pair is missed.
    """

    def record_exprs(group: str, place_a: str, place_b: str) -> list[str]:
        return [
            "1L AS meetings",
            f"bigint({place_a} < {place_b}) AS a_ahead",
            f"bigint({place_b} < {place_a}) AS b_ahead",
            f"{group} AS last_group",
        ]

    aggregations = [
        F.sum(name).alias(name) for name in ("meetings", "a_ahead", "b_ahead")
    ]
    aggregations.append(F.max("last_group").alias("last_group"))
    id_exprs = ["a.member AS member_a", "b.member AS member_b"]
    pair_keys = ["member_a", "member_b"]

    members = stage(with_group_size(stage(members)))
    skewed_df = members.where(f"size > {get_tile_size(members)}")
    if skewed_df.isEmpty():
        # Pairing multiplies the row count, so repartition across all tasks first.
        meetings_df = tiled_pairs(
            members.repartition(get_shuffle_partitions(members), "member")
        )
        meetings_df = meetings_df.selectExpr(
            *id_exprs, *record_exprs("group", "a.place", "b.place")
        )
        return meetings_df.groupBy(pair_keys).agg(*aggregations).where("meetings >= 2")

    largest_df = skewed_df.groupBy("member").agg(
        F.max(F.struct("size", "group")).alias("left_out")
    )
    annotated_df = join_null_safe(members, largest_df, ["member"], "left")
    remaining_df = annotated_df.where("NOT group <=> left_out.group")
    # If the two members excluded different groups, they can share only the smaller one.
    excluded_group_sql = "least(a.left_out, b.left_out).group AS group"
    candidates_df = stage(
        tiled_pairs(stage(with_group_size(remaining_df.drop("size"))))
        .selectExpr(
            *id_exprs, excluded_group_sql, *record_exprs("group", "a.place", "b.place")
        )
        .groupBy(*pair_keys, "group")
        .agg(*aggregations)
    )
    lookup_df = candidates_df.select(*pair_keys, "group")
    for side in "ab":
        places = skewed_df.selectExpr(
            "group", f"member AS member_{side}", f"place AS place_{side}"
        )
        lookup_df = lookup_df.join(places, ["group", f"member_{side}"])
    lookup_df = lookup_df.selectExpr(
        *pair_keys, *record_exprs("group", "place_a", "place_b")
    )
    meetings_df = candidates_df.drop("group").union(lookup_df)
    return meetings_df.groupBy(pair_keys).agg(*aggregations).where("meetings >= 2")


def count_cooccurring_members(members: DataFrame) -> DataFrame:
    """Count the distinct members sharing a ``group`` with each ``member``, as ``companions``.

    A member's largest group is counted from its size. Only their other groups are expanded into
    tiled pairs and anti-joined against the largest, so one very large group generates no pairs.
    """
    members = stage(with_group_size(members))
    largest_df = stage(
        members.groupBy("member").agg(F.max(F.struct("size", "group")).alias("largest"))
    )
    co_members_df = members.selectExpr("group", "member AS companion")
    remaining_df = members.join(largest_df, "member").where("group <> largest.group")
    remaining_sizes_df = remaining_df.groupBy("group").agg(F.count("*").alias("guests"))
    sides = (
        join_null_safe(df, remaining_sizes_df, ["group"])
        for df in (remaining_df, members)
    )
    left, right = _assign_tiles(*sides, few="guests")
    extra_pairs_df = (
        # Pairing multiplies the row count, so spread even small tiles across all tasks.
        left.repartition(get_shuffle_partitions(members), *TILE_KEY)
        .join(right.hint("merge"), TILE_KEY)
        .selectExpr("a.member", "a.largest.group", "b.member AS companion")
        .distinct()
        .join(co_members_df, ["group", "companion"], "left_anti")
    )
    counts_df = largest_df.selectExpr("member", "largest.size - 1 AS companions").union(
        extra_pairs_df.selectExpr("member", "1L")
    )
    return counts_df.groupBy("member").agg(F.sum("companions").alias("companions"))
