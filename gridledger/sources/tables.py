"""Parquet tables with atomic commits, so readers never see a partial write.

Data is first written to a new folder next to the live ones. A small numbered pointer file then
commits the list of folders that make up the table, and readers use the latest pointer. A job that
fails before writing the pointer leaves the table unchanged. Each table has one writer at a time.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger.sources.folders import Folder
from gridledger.sources.formats import read_json, write_json
from gridledger.sources.inputs import create_empty_df, read_parquet

# Name prefix of a table's data folders.
_COPY = "rows"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a stream. A batch replayed after a restart keeps its number."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table."""

    folders: list[str] = field(default_factory=list)
    """The data folders owned by the table, oldest first."""
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    """The upsert key, if any. Rows in later folders replace earlier rows with the same key."""
    base: str | None = None
    """The location of external data that the table was seeded from."""
    delivered: dict[str, int] = field(default_factory=dict)
    """The last committed batch number for each stream."""


def _format_pointer_name(number: int) -> str:
    return f"{number:012d}"


def _get_version_folders(*versions: Version | None) -> set[str]:
    return {name for version in versions if version for name in version.folders}


def _parse_pointer_versions(pointer: dict) -> tuple[Version, Version | None]:
    return Version(**pointer["live"]), pointer["previous"] and Version(
        **pointer["previous"]
    )


class Table:
    """A table that supports overwrite and append. The schema defaults to that of the written data.

    With ``keep_replaced``, replaced data stays readable until ``expire`` removes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        keep_replaced: bool = False,
    ):
        self.spark = spark
        self.keep_replaced = keep_replaced
        self._data = Folder(spark, location)
        self._pointers = Folder(spark, self._data.child("_pointers"))
        self._initial = Version(schema=schema.jsonValue() if schema else None)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._pointers.has(_format_pointer_name(1))

    def live(self) -> Version:
        """Return the version currently visible to readers."""
        return self._state()[1]

    def read(self) -> DataFrame:
        """Read the live version."""
        return self._rows(self.live())

    def added_since(self, start_version: Version) -> DataFrame:
        """Return the rows appended after ``start_version``."""
        live = self.live()
        start_folders = set(start_version.folders)
        new_folders = [name for name in live.folders if name not in start_folders]
        return self._rows(Version(new_folders, live.schema))

    def build(
        self,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        delivery: MicroBatch | None = None,
    ) -> Version:
        """Stage ``df`` as an uncommitted version that is not visible to readers.

        With ``sort_by``, the files are sorted and cover non-overlapping ranges, so a filter on
        the leading column skips most of them.
        """
        name = self._data.claim(_COPY)
        self._write(df.orderBy(*sort_by) if sort_by else df, self._data.child(name))
        schema = self._initial.schema or df.schema.jsonValue()
        batch_numbers = dict([delivery]) if delivery else {}
        return replace(
            self._initial, folders=[name], schema=schema, delivered=batch_numbers
        )

    def swap(self, staged: Version, keep_previous: bool = False) -> None:
        """Commit a staged version as the live one, and drop the old data unless it is retained.

        Dropped files are deleted only if this run wrote them. Files from earlier runs, which a
        slow reader may still have open, are only reported by ``unused_locations``.
        """
        number, live, previous = self._state()
        self._commit(number + 1, staged, live if keep_previous and number else None)
        if not self.keep_replaced:
            self._drop(live, previous)

    def publish(
        self, df: DataFrame, sort_by: Sequence[str] = (), keep_previous: bool = False
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored rows."""
        staged = self.build(df, sort_by)
        self.swap(staged, keep_previous)
        return self._rows(staged)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Optimise the data layout with ``transform`` and return the rewritten rows as stored.

        A rewrite can be slow, so concurrent appends are preserved. The old version is also kept.
        """
        old_folders = self.live().folders
        staged = self.build(transform(self.read()))
        number, live, previous = self._state()
        if live.folders[: len(old_folders)] != old_folders:
            raise FileExistsError(
                f"another writer replaced {self._data.location} first"
            )
        folders = staged.folders + live.folders[len(old_folders) :]
        self._commit(number + 1, replace(live, folders=folders, base=None), live)
        if not self.keep_replaced:
            self._drop(previous)
        return self._rows(staged)

    def roll_back(self) -> None:
        """Swap the live version with the retained previous version. No data is written."""
        number, live, previous = self._state()
        if previous is None:
            raise LookupError(f"{self._data.location} has no kept version to return to")
        self._commit(number + 1, previous, live)

    def append(self, df: DataFrame, delivery: MicroBatch | None = None) -> DataFrame:
        """Append ``df`` by column name, commit ``delivery`` with it and return the new rows."""
        return self._extend(self.build(df, delivery=delivery))

    def append_any(
        self, df: DataFrame, delivery: MicroBatch | None = None
    ) -> DataFrame:
        """Like ``append``, but for often-empty input: an empty ``df`` adds no data folder."""
        staged = self.build(df, delivery=delivery)
        if self._rows(staged).isEmpty():
            self._drop(staged)
            staged = replace(staged, folders=[])
        return self._extend(staged)

    def note(self, delivery: MicroBatch) -> None:
        """Mark a micro-batch as committed without writing any rows."""
        number, live, previous = self._state()
        updated = replace(live, delivered=live.delivered | dict([delivery]))
        self._commit(number + 1, updated, previous)

    def has_taken(self, delivery: MicroBatch) -> bool:
        """Return whether ``delivery`` is the last micro-batch committed from its stream."""
        return self.live().delivered.get(delivery.stream) == delivery.number

    def append_once(self, df: DataFrame, delivery: MicroBatch) -> None:
        """Append a micro-batch idempotently, skipping a replay of the last committed batch."""
        if not self.has_taken(delivery):
            self.append_any(df, delivery)

    def unused_locations(self) -> list[str]:
        """List dropped and uncommitted data folders for the storage owner to clean up."""
        referenced = self._used() | {"_pointers"}
        return [
            self._data.child(name)
            for name in self._data.names()
            if name not in referenced
        ]

    def expired_locations(self, retention: timedelta) -> list[str]:
        """List data folders unreferenced by the live and previous versions for ``retention``.

        Only previously committed folders qualify, so an in-progress write is never included.
        """
        return [self._data.child(name) for name in self._expired(retention)]

    def expire(self, retention: timedelta) -> None:
        """Delete the ``expired_locations`` that were written by the current run."""
        for name in self._expired(retention):
            self._data.remove_if_own(name)

    def stored_rows(self) -> int:
        """Count the rows in all of the table's data folders, including unreferenced ones."""
        folders = [name for name in self._data.names() if name.startswith(f"{_COPY}-")]
        return self._rows(Version(folders, self.live().schema)).count()

    def _expired(self, retention: timedelta) -> list[str]:
        number = self._last_number()
        cutoff = time.time() - retention.total_seconds()
        replaced_at = self._pointer(number).get("replaced", {}) if number else {}
        return [
            name
            for name, ts in replaced_at.items()
            if ts <= cutoff and self._data.has(name)
        ]

    def _extend(self, staged: Version) -> DataFrame:
        number, live, previous = self._state()
        updated = replace(
            live,
            folders=live.folders + staged.folders,
            schema=live.schema or staged.schema,
            delivered=live.delivered | staged.delivered,
        )
        self._commit(number + 1, updated, previous)
        return self._rows(Version(staged.folders, updated.schema))

    def _drop(self, *versions: Version | None) -> None:
        for name in _get_version_folders(*versions) - self._used():
            self._data.remove_if_own(name)

    def _used(self) -> set[str]:
        _, live, previous = self._state()
        return _get_version_folders(live, previous)

    def _rows(self, version: Version) -> DataFrame:
        if version.schema is None:
            raise LookupError(f"nothing has been published at {self._data.location}")
        locations = [version.base] if version.base else []
        locations += map(self._data.child, version.folders)
        schema = StructType.fromJson(version.schema)
        return (
            self._scan(schema, locations)
            if locations
            else create_empty_df(self.spark, schema)
        )

    def _scan(self, schema: StructType, locations: list[str]) -> DataFrame:
        return read_parquet(self.spark, schema, *locations)

    def _write(self, df: DataFrame, location: str) -> None:
        df.write.parquet(location)

    def _state(self) -> tuple[int, Version, Version | None]:
        """Return the latest pointer's number, live version and retained previous version."""
        number = self._last_number()
        if not number:
            return 0, self._initial, None
        return number, *_parse_pointer_versions(self._pointer(number))

    def _pointer(self, number: int) -> dict:
        return json.loads(self._pointers.read_text(_format_pointer_name(number)))

    def _last_number(self) -> int:
        """Return the latest pointer number, or 0 if there is none.

        Numbers are contiguous from 1, so an exponential search avoids listing years of pointers.
        """

        def is_missing(number: int) -> bool:
            return not self._pointers.has(_format_pointer_name(number))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1

    def _commit(self, number: int, live: Version, previous: Version | None) -> None:
        pointer = {"live": asdict(live), "previous": previous and asdict(previous)}
        if number > 1:
            pointer["replaced"] = self._replaced(
                self._pointer(number - 1), live, previous
            )
        self._pointers.create_text(_format_pointer_name(number), json.dumps(pointer))

    def _replaced(
        self, old_pointer: dict, *versions: Version | None
    ) -> dict[str, float]:
        """Return when each folder was replaced, once ``versions`` supersede ``old_pointer``."""
        replaced_at, referenced = old_pointer.get("replaced", {}), _get_version_folders(
            *versions
        )
        if (
            superseded := _get_version_folders(*_parse_pointer_versions(old_pointer))
            - referenced
        ):
            replaced_at = {
                name: ts for name, ts in replaced_at.items() if self._data.has(name)
            }
            replaced_at |= dict.fromkeys(sorted(superseded), time.time())
        return {name: ts for name, ts in replaced_at.items() if name not in referenced}


class JsonTable(Table):
    """A table stored as JSON. Records may contain fields that are not in the read schema."""

    def _scan(self, schema: StructType, locations: list[str]) -> DataFrame:
        return read_json(self.spark, schema, *locations)

    def _write(self, df: DataFrame, location: str) -> None:
        write_json(df, location)
