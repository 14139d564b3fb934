"""Tests for pairwise counts, sums and connected components against brute force, with skewed groups."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from gridledger.operators import pairs
from gridledger.operators.components import connected_components
from gridledger.operators.reciprocals import ReciprocalSums
from tests.support import get_physical_plan, records, collect_sorted_tuples

MEMBERS_SCHEMA = "group bigint, member bigint, place bigint"


def generate_groups(seed):
    """Return a member-to-position mapping for each group, with frequent ties."""
    rng = random.Random(seed)
    sizes = [35, 20, 20, 9, 4, 3, 3, 2, 2, 1]
    return {
        group: {member: rng.randrange(4) for member in rng.sample(range(45), size)}
        for group, size in enumerate(sizes)
    }


def make_members_df(spark, groups):
    rows = [
        (group, *entry)
        for group, positions in groups.items()
        for entry in positions.items()
    ]
    return spark.createDataFrame(rows, MEMBERS_SCHEMA)


def test_head_to_head_includes_all_pairs_sharing_multiple_groups(either_spark):
    groups = generate_groups(1)
    matchups_by_pair = defaultdict(list)
    for group, positions in groups.items():
        for a, b in combinations(sorted(positions), 2):
            matchups_by_pair[a, b].append(
                (positions[a] < positions[b], positions[b] < positions[a], group)
            )
    expected = []
    for pair, matchups in sorted(matchups_by_pair.items()):
        a_ahead, b_ahead, shared_groups = zip(*matchups, strict=True)
        if len(matchups) > 1:
            expected.append(
                (*pair, len(matchups), sum(a_ahead), sum(b_ahead), max(shared_groups))
            )
    assert (
        collect_sorted_tuples(
            pairs.head_to_head_records(make_members_df(either_spark, groups))
        )
        == expected
    )


def test_single_large_group_avoids_pair_explosion(spark):
    large_group_df = spark.range(200_000).selectExpr(
        "0L AS group", "id AS member", "id AS place"
    )
    members_df = large_group_df.union(make_members_df(spark, {1: {3: 1, 8: 0, -1: 2}}))
    assert collect_sorted_tuples(pairs.head_to_head_records(members_df)) == [
        (3, 8, 2, 1, 1, 1)
    ]
    cooccurrence_df = pairs.count_cooccurring_members(members_df).where(
        "member IN (-1, 3, 4)"
    )
    assert collect_sorted_tuples(cooccurrence_df) == [
        (-1, 2),
        (3, 200_000),
        (4, 199_999),
    ]


def test_cooccurring_members_are_counted_once_across_groups(spark):
    groups = generate_groups(2)
    cooccurring_members = defaultdict(set)
    for positions in groups.values():
        for member in positions:
            cooccurring_members[member].update(positions)
    expected = sorted(
        (member, len(members) - 1) for member, members in cooccurring_members.items()
    )
    assert (
        collect_sorted_tuples(
            pairs.count_cooccurring_members(make_members_df(spark, groups))
        )
        == expected
    )


def test_reciprocal_sums_have_double_precision(either_spark):
    groups, rng = generate_groups(3), random.Random(3)
    value_by_member = {
        member: math.exp(rng.gauss(0, 1 + member % 2 * 5)) for member in range(45)
    }
    values_df = either_spark.createDataFrame(
        value_by_member.items(), "member bigint, value double"
    )
    sums = ReciprocalSums(pairs.with_group_size(make_members_df(either_spark, groups)))
    rows = records(sums.of(values_df))
    assert len(rows) == sum(map(len, groups.values()))
    for row in rows:
        others = groups[row["group"]].keys() - {row["member"]}
        expected = math.fsum(
            1 / (row["value"] + value_by_member[other]) for other in others
        )
        assert row["total"] == pytest.approx(
            expected, rel=1e-13, abs=1e-14 / row["value"]
        )


def test_connected_components_handles_long_path_and_large_star_graphs(spark):
    path_nodes = random.Random(4).sample(range(60), 60)
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    edges_df = spark.createDataFrame(
        [*pairwise(path_nodes), *star_edges, (999, 999)], "a bigint, b bigint"
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert collect_sorted_tuples(connected_components(edges_df, "a", "b")) == expected


def test_large_overlapping_groups_use_tiled_pair_generation(spark):
    members_df = spark.range(1500).selectExpr(
        "id div 800 AS group", "if(id < 800, id, id - 500) member"
    )
    cooccurrence_df = pairs.count_cooccurring_members(members_df)
    assert re.search(
        r"hashpartitioning\(group#\w+, tile_a#\w+, tile_b#\w+",
        get_physical_plan(cooccurrence_df),
    )
    assert collect_sorted_tuples(cooccurrence_df.groupBy("companions").count()) == [
        (699, 200),
        (799, 300),
        (999, 500),
    ]
