"""Near-duplicate document grouping with MinHash LSH banding and star-shaped candidate edges.

1. Documents with identical shingle sets are linked to the one with the minimum id, which represents
   them in the remaining steps.
2. Each band of a one-permutation signature is a bucket key. Bucket members get an edge to the
   minimum id, the *hub*, so a bucket of n documents produces n edges rather than n² pairs.
3. A hub and its neighbours form a *star*. A task verifies those edges on the full shingle sets.
   Members that do not match the hub are compared with the others in the same task, so a poorly
   chosen hub causes no missed edges. The task returns one edge per connected member.
4. A star too large for one task is first pruned of members with too many unique shingles to match
   any other. The rest is split into slices, each verified as a *tile*. Members still outside the
   star's largest component are then compared with the other slices too.
5. The groups are the connected components of all verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridledger.llm.arrays import (
    RaggedArray,
    to_arrow_lists,
    sizes_to_offsets,
    distinct,
)
from gridledger.llm.minhash import band_keys, bins_per_band, compute_signatures
from gridledger.llm.tasks import (
    CHUNK_ROWS,
    Columns,
    iter_chunks,
    select_id_and_text,
    map_chunks,
    map_stream,
    read_table,
    materialize_and_free_shuffle,
)
from gridledger.llm.words import shingle_sets
from gridledger.operators.components import connected_components
from gridledger.operators.joins import join_null_safe
from gridledger.sources.scratch import release_staged_tables

# Minimum weight of a document, in shingles, when sizing slices. Caps the documents per slice.
MIN_WEIGHT = 256

# ``digest`` identifies a shingle set, and ``tag`` is a shorter hash of the same set.
SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, tag bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Detects near-duplicate documents by the Jaccard similarity of lower-cased word shingles."""

    percent: int = 80
    """Minimum Jaccard similarity, as a percentage, for two documents to be linked."""
    shingle_words: int = 5
    bins: int = 256
    miss_rate: float = 1e-5
    """Probability that a pair exactly at the threshold shares no bucket. Sets the band width."""
    slice_shingles: int = 1_000_000
    """Approximate number of shingles a task holds in memory. Does not affect the result."""

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the minimum id in the connected component, and that document is kept.
        Texts are compared in full. Rows with a null or blank text or a null id match nothing and
        are kept. Rows that share an id count as one document, but each gets an output row.
        Other columns are ignored, and empty input produces empty output.
        """
        texts = select_id_and_text(documents)
        sketches = materialize_and_free_shuffle(
            map_chunks(texts, self._sketch, SKETCH_SCHEMA)
        )
        valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        by_set = valid_sketches.groupBy("digest", "tag", "n_shingles", "buckets")
        distinct_sets = materialize_and_free_shuffle(
            by_set.agg(F.min("doc_id").alias("root"))
        )
        exact_edges = valid_sketches.join(distinct_sets, "digest").select(
            "doc_id", "root"
        )

        stars = materialize_and_free_shuffle(self._stars(distinct_sets))
        tiles = _split_stars_into_tiles(stars.where("slices = 1"), "hub")
        oversized = stars.where("slices > 1")
        if not oversized.isEmpty():
            pruned = materialize_and_free_shuffle(
                self._hopeful(texts, distinct_sets, oversized)
            )
            tiles = tiles.union(_split_stars_into_tiles(pruned, "centre"))
            oversized = pruned.where("slices > 1")
        edges = self._confirm(texts, tiles).unionByName(exact_edges)
        components = connected_components(edges, "doc_id", "root")
        if not oversized.isEmpty():
            cross_slice_edges = self._confirm(
                texts, self._visits(_with_component_id(oversized, components))
            )
            edges = cross_slice_edges.union(components.select("node", "component"))
            components = connected_components(edges, "doc_id", "root")
        release_staged_tables(distinct_sets, stars)

        grouped = _with_component_id(
            sketches.select("doc_id", "n_shingles"), components
        )
        return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the minimum-id document of each of the ``groups``, with all its columns.

        Rows with the same id and text are deduplicated as well.
        """
        duplicate_ids = self.groups(documents).where("NOT kept").select("doc_id")
        deduplicated = documents.join(
            duplicate_ids, "doc_id", "left_anti"
        ).dropDuplicates(["doc_id", "text"])
        return deduplicated.to(documents.schema)

    def _sketch(self, chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets(chunk["text"], self.shingle_words)
        band_width = bins_per_band(self.percent / 100, self.bins, self.miss_rate)
        keys = band_keys(compute_signatures(sets, self.bins), band_width)
        digests = [xxh3_128_digest(sets[row]) for row in range(len(sets))]
        buckets = to_arrow_lists(keys.ravel(), np.arange(len(sets) + 1) * keys.shape[1])
        return chunk["doc_id"], sets.sizes, digests, _tags(sets), buckets

    def _holdings(self, chunk: pa.RecordBatch) -> Columns:
        """Return a chunk's distinct shingles, each with its frequency and a containing set's tag."""
        sets = shingle_sets(chunk["text"], self.shingle_words)
        indices, inverse = distinct(sets.values)
        tags = _tags(sets)[sets.owners[indices]]
        return sets.values[indices].view(np.int64), np.bincount(inverse), tags

    def _parts(self, members: DataFrame, alias: str, *extra_aggs: Column) -> DataFrame:
        """Compute how many partitions each hub's members need, along with any ``extra_aggs``."""
        n_partitions = F.least(
            F.ceil(F.sum("weight") / self.slice_shingles), F.count("*")
        )
        return members.groupBy("hub").agg(n_partitions.alias(alias), *extra_aggs)

    def _stars(self, distinct_sets: DataFrame) -> DataFrame:
        """Return the members of each hub's buckets, including the hub, with its slice count."""
        bucketed = distinct_sets.selectExpr(
            "root AS doc_id",
            f"greatest(n_shingles, {MIN_WEIGHT}) AS weight",
            "explode(buckets) AS bucket",
        )
        hubs = (
            bucketed.groupBy("bucket")
            .agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
            .where("members > 1")
        )
        edges = join_null_safe(bucketed, hubs, ["bucket"]).select(
            "hub", "doc_id", "weight"
        )
        members = materialize_and_free_shuffle(edges.distinct())
        return join_null_safe(members, self._parts(members, "slices"), ["hub"])

    def _hopeful(
        self, texts: DataFrame, distinct_sets: DataFrame, stars: DataFrame
    ) -> DataFrame:
        """Prune members that cannot match within their star, and set ``centre`` and ``slices``.

        A *private* shingle, which no other member has, adds to every union but no intersection.
        This prunes most pages that share only a template. The member with the fewest private
        shingles is the most likely to match the rest, so it becomes the centre.
        """
        member_texts = texts.join(stars.select("doc_id"), "doc_id", "left_semi")
        private_counts = (
            map_chunks(
                member_texts,
                self._holdings,
                "shingle bigint, holders bigint, tag bigint",
            )
            .groupBy("shingle")
            .agg(F.sum("holders").alias("holders"), F.min("tag").alias("tag"))
            .where("holders = 1")
            .groupBy("tag")
            .agg(F.count("*").alias("private"))
        )
        sets = distinct_sets.selectExpr("root AS doc_id", "tag", "n_shingles")
        members = materialize_and_free_shuffle(
            stars.join(sets.join(private_counts, "tag", "left"), "doc_id").fillna(0)
        )
        hub_minimums = members.groupBy("hub").agg(
            F.min("private").alias("fewest"), F.min("n_shingles").alias("smallest")
        )
        max_intersection = "(n_shingles - private)"
        min_union = f"(n_shingles + greatest(fewest, smallest - {max_intersection}))"
        candidates = join_null_safe(
            members.drop("slices"), hub_minimums, ["hub"]
        ).where(f"100 * {max_intersection} >= {self.percent} * {min_union}")
        centre = F.expr("min(struct(private, doc_id)).doc_id AS centre")
        return join_null_safe(
            candidates, self._parts(candidates, "slices", centre), ["hub"]
        )

    def _visits(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing members outside a star's largest component with all its slices."""
        members = materialize_and_free_shuffle(members)
        component_sizes = members.groupBy("hub", "component_id").count()
        largest = component_sizes.groupBy("hub").agg(
            F.expr("max(struct(count, component_id)).component_id AS largest")
        )
        unmatched = join_null_safe(members, largest, ["hub"]).where(
            "component_id <> largest"
        )
        partition_counts = self._parts(unmatched, "parties")
        member_tiles = join_null_safe(members, partition_counts, ["hub"]).selectExpr(
            "hub",
            "doc_id",
            "component_id",
            "explode(sequence(0, parties - 1)) AS party",
            "pmod(xxhash64(doc_id), slices) AS slice",
        )
        unmatched_tiles = join_null_safe(
            unmatched, partition_counts, ["hub"]
        ).selectExpr(
            "hub",
            "doc_id",
            "component_id",
            "pmod(xxhash64(doc_id), parties) AS party",
            "explode(sequence(0, slices - 1)) AS slice",
        )
        return member_tiles.unionByName(unmatched_tiles)

    def _confirm(self, texts: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return edges from ``doc_id`` to ``root`` that connect similar documents in each tile."""
        tile_keys = ["hub", "slice", "party"]
        # Spark underestimates the size of an exploded plan, so the hint prevents a broadcast join.
        rows = texts.join(tiles.hint("merge"), "doc_id").distinct()
        partitioned = rows.repartition(*tile_keys).sortWithinPartitions(
            *tile_keys, "doc_id"
        )
        return map_stream(
            partitioned, self._confirm_tiles, "doc_id bigint, root bigint"
        )

    def _confirm_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        def iter_members() -> Iterator[tuple[tuple, int, np.ndarray]]:
            for chunk in iter_chunks(batches):
                sets = shingle_sets(chunk["text"], self.shingle_words)
                keys = chunk.select(
                    ["hub", "slice", "party", "component_id"]
                ).to_pydict()
                for row, (*tile_key, component) in enumerate(
                    zip(*keys.values(), strict=True)
                ):
                    yield tile_key, component, sets[row]

        edges: list[tuple[int, int]] = []
        for _, tile_members in groupby(iter_members(), itemgetter(0)):
            _, components, sets = zip(*tile_members, strict=True)
            tile_sets = RaggedArray(
                np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))
            )
            roots = cluster_similar_sets(
                tile_sets, np.array(components), self.percent
            ).tolist()
            edges += {
                edge
                for edge in zip(components, roots, strict=True)
                if edge[0] != edge[1]
            }
            if len(edges) >= CHUNK_ROWS:
                yield np.array(edges, np.int64).T
                edges = []
        yield np.array(edges, np.int64).reshape(-1, 2).T


def cluster_similar_sets(
    sets: RaggedArray, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Return, for each set, the minimum label in its connected component of similar sets.

    Each set in turn is the centre, and is compared with the later sets not yet in its component.
    A shingle unique to one set is in no intersection, which prunes most pairs before comparison.
    """
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared = RaggedArray(shingle_ids, sets.bounds).keep(counts[shingle_ids] > 1)
    labels = labels.copy()
    in_centre = np.zeros(len(counts), bool)

    def filter_similar(
        centre: int, others: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        union = sets.sizes[centre] + sets.sizes[others] - intersection
        return others[100 * intersection >= percent * union]

    candidates = np.flatnonzero(
        (100 * shared.sizes >= percent * sets.sizes) & (sets.sizes > 0)
    )
    for start, centre in enumerate(candidates[:-1], 1):
        others = candidates[start:][labels[candidates[start:]] != labels[centre]]
        others = filter_similar(
            centre, others, np.minimum(shared.sizes[centre], shared.sizes[others])
        )
        if len(others):
            other_sets = shared.take(others)
            in_centre[shared[centre]] = True
            matches = filter_similar(
                centre, others, other_sets.sum(in_centre[other_sets.values])
            )
            in_centre[shared[centre]] = False
            merged_labels = labels[np.append(matches, centre)]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels


def _tags(sets: RaggedArray) -> np.ndarray:
    return sets.sum(sets.values).view(np.int64)


def _split_stars_into_tiles(stars: DataFrame, centre_col: str) -> DataFrame:
    """Build one tile per slice of a star, replicating the ``centre_col`` member to all of them."""
    slice_ids = f"if(doc_id = {centre_col}, sequence(0, slices - 1), array(pmod(xxhash64(doc_id), slices)))"
    return stars.selectExpr(
        "hub",
        "doc_id",
        "doc_id AS component_id",
        "0L AS party",
        f"explode({slice_ids}) AS slice",
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, F.expr("doc_id = node"), "left")
    return joined.select(
        *df.columns, F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at an 85% Jaccard threshold and flag the one to keep in each group."""
    return NearDuplicateDetector(percent=85).groups(
        read_table(spark, data_dir, "documents")
    )
