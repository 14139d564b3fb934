"""Incrementally maintained tables that write only changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger.operators.delta import upsert_layers, surplus_rows, unseen_rows
from gridledger.operators.lookup import KeyFilter
from gridledger.sources.folders import Folder
from gridledger.sources.tables import MicroBatch, Table, Version

# A table with more change directories than this is compacted into one sorted directory.
MAX_CHANGE_FOLDERS = 24

# Optional tombstone column for keyed tables. A true value marks the row's key as deleted.
REMOVED = "_removed"


class HistoryTable(Table):
    """An append-only table that inserts only previously unseen rows, timestamped by ``loaddate``.

    ``entity`` is the ID column used to look up the existing rows that a load is compared against.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, entity: str
    ):
        super().__init__(spark, location, schema)
        self.entity = entity

    def start_from(self, base: str) -> None:
        """Bootstrap a new history from existing Parquet data without copying or modifying it."""
        if not self.exists():
            self.swap(replace(self.live(), base=Folder(self.spark, base).qualified()))

    def last_append(self) -> MicroBatch:
        """Return the latest offset in the append stream. A full rewrite starts a new stream."""
        version = self.live()
        return MicroBatch(
            version.base or "".join(version.folders[:1]), len(version.folders)
        )

    def appended_after(self, number: int) -> DataFrame:
        """Return the rows appended after an earlier ``last_append`` offset of the same stream."""
        return self.added_since(Version(self.live().folders[:number]))

    def extend(self, staged_df: DataFrame, keep_copies: bool = False) -> DataFrame:
        """Idempotently append the new rows in ``staged_df`` and return them.

        ``staged_df`` is scanned more than once, so it should be materialized to files.
        """
        diff_fn = surplus_rows if keep_copies else unseen_rows
        new_df = diff_fn(staged_df, self._held_for(staged_df), "loaddate")
        return self.append_any(new_df.sortWithinPartitions(self.entity))

    def lacking(self, staged_df: DataFrame, origin_col: str) -> DataFrame:
        """Return the rows that ``extend`` would append, each with its minimum ``origin_col``."""
        return unseen_rows(
            staged_df, self._held_for(staged_df).drop("loaddate"), origin_col
        )

    def backdate(self, staged_df: DataFrame) -> None:
        """Set each existing row's ``loaddate`` to its earliest value in the table or ``staged_df``.

        Use after an out-of-order batch. This rewrites the full history, so it suits small tables.
        """
        self.rewrite(
            lambda df: unseen_rows(df.unionByName(staged_df), df.limit(0), "loaddate")
        )

    def _held_for(self, staged_df: DataFrame) -> DataFrame:
        version = self.live()
        df = self._rows(version)
        return (
            KeyFilter(staged_df, [self.entity]).apply(df)
            if version.base or version.folders
            else df
        )


class LookupTable(Table):
    """A narrow table that grows by small appends and is kept sorted for lookups by one column."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, sort_by: str
    ):
        super().__init__(spark, location, schema)
        self.sort_by = sort_by

    def add(self, df: DataFrame, delivery: MicroBatch | None = None) -> DataFrame:
        """Append ``df`` and return the written rows."""
        if len(self.live().folders) > MAX_CHANGE_FOLDERS:
            self.rewrite(lambda existing_df: existing_df.orderBy(self.sort_by))
        return self.append_any(df.sortWithinPartitions(self.sort_by), delivery)


class KeyedTable(Table):
    """A merge-on-read table in which an upsert replaces all rows for each incoming key.

    Upserts write only the changed rows; superseded rows are filtered out at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self._initial = replace(self._initial, key=self.key)

    def upsert(self, df: DataFrame, delivery: MicroBatch | None = None) -> DataFrame:
        """Idempotently upsert ``df`` by key and return the written rows."""
        if len(self.live().folders) > MAX_CHANGE_FOLDERS:
            self.rewrite(lambda existing_df: existing_df.orderBy(self.key))
        return self.append(df, delivery)

    def read(self, only: KeyFilter | None = None) -> DataFrame:
        """Read the current rows, optionally filtered on a subset of the key columns."""
        version = self.live()
        if not version.folders:
            return self._rows(version)
        layers = [
            self._rows(Version([name], version.schema)) for name in version.folders
        ]
        df = upsert_layers(
            [only.apply(layer) if only else layer for layer in layers], self.key
        )
        if REMOVED in df.columns:
            return df.where(f"{REMOVED} IS NOT TRUE").drop(REMOVED)
        return df


class SummaryTable(Table):
    """A running aggregate over a stream, stored as one partial aggregate per micro-batch.

    ``summarise`` must be able to re-aggregate its own output, as sum, min and max can. Partial
    aggregates are looked up by the ``group`` columns, a subset of its grouping keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        group: Sequence[str],
        summarise: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, location)
        self.group = list(group)
        self.summarise = summarise

    def absorb(self, batch_df: DataFrame, delivery: MicroBatch) -> DataFrame:
        """Merge a micro-batch exactly once and return the full aggregates for its groups.

        A stream that lost its checkpoint replays all data, so a new stream ID resets the table.
        """
        if delivery.stream not in self.live().delivered:
            self.swap(self.build(self.summarise(batch_df), delivery=delivery))
        elif not self.has_taken(delivery):
            if len(self.live().folders) > MAX_CHANGE_FOLDERS:
                self.rewrite(self._merged)
            self.append(self.summarise(batch_df), delivery)
        version = self.live()
        latest_df = self._rows(Version(version.folders[-1:], version.schema))
        if len(version.folders) == 1:
            return latest_df
        return self.summarise(
            KeyFilter(latest_df, self.group).apply(self._rows(version))
        )

    def _merged(self, parts: DataFrame) -> DataFrame:
        # Sort by all columns so that a skewed group can span multiple files.
        return self.summarise(parts).orderBy(
            *self.group, *parts.drop(*self.group).columns
        )
