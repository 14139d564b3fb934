"""Tests for table publish, rollback, append and upsert operations."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridledger.operators.lookup import KeyFilter
from gridledger.schemas.types import BIGINT, STRING, TIMESTAMP, record
from gridledger.sources import incremental, tables
from gridledger.sources.folders import Folder
from gridledger.sources.incremental import HistoryTable, KeyedTable, SummaryTable
from gridledger.sources.tables import MicroBatch, Table
from tests.support import at, separate_run, collect_sorted_tuples


def make_numbers_df(spark, *values):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias("n")
    )


def list_data_folders(location):
    return list(Path(location).glob("rows-*"))


def test_reading_unpublished_table_requires_schema(spark, tmp_path):
    with pytest.raises(LookupError, match="nothing has been published"):
        Table(spark, tmp_path).read()
    assert collect_sorted_tuples(Table(spark, tmp_path, record(n=BIGINT)).read()) == []


def test_failed_or_abandoned_build_preserves_live_and_previous_versions(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    table.publish(make_numbers_df(spark, 1))
    table.publish(make_numbers_df(spark, 2), keep_previous=True)
    table.build(make_numbers_df(spark, 3))
    with pytest.raises(Exception, match="out of fuel"):
        table.publish(
            make_numbers_df(spark, 4).where("assert_true(n < 4, 'out of fuel') IS NULL")
        )

    reopened_table = Table(spark, tmp_path)
    assert collect_sorted_tuples(reopened_table.read()) == [(2,)]
    reopened_table.roll_back()
    assert collect_sorted_tuples(table.read()) == [(1,)]
    assert len(table.unused_locations()) == 2


def test_replaced_version_is_deleted_only_by_the_run_that_wrote_it(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.publish(make_numbers_df(spark, 1))
    Table(spark, tmp_path).publish(make_numbers_df(spark, 2))
    (first_run_folder,) = list_data_folders(tmp_path)
    with pytest.raises(LookupError, match="no kept version"):
        table.roll_back()

    second_run_table = Table(spark, tmp_path)
    with separate_run():
        second_run_table.publish(make_numbers_df(spark, 3))
    assert first_run_folder.exists()
    assert second_run_table.unused_locations() == [str(first_run_folder)]


def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_publish(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    concurrent_writer = Table(spark, tmp_path)

    def with_concurrent_write(write, value, **options):
        def transform(df):
            write(make_numbers_df(spark, value), **options)
            return df.distinct()

        return transform

    table.append(make_numbers_df(spark, 1, 1))
    table.rewrite(with_concurrent_write(concurrent_writer.append, 2))
    assert collect_sorted_tuples(table.read()) == [(1,), (2,)]
    with pytest.raises(FileExistsError):
        table.rewrite(
            with_concurrent_write(concurrent_writer.publish, 3, keep_previous=True)
        )
    assert collect_sorted_tuples(table.read()) == [(3,)]


def test_live_version_resolves_latest_pointer(spark, tmp_path):
    table = Table(spark, tmp_path)
    versions = [table.build(make_numbers_df(spark, n)) for n in range(3)]
    for i in range(18):
        Table(spark, tmp_path).swap(versions[i % 3])
        assert table.live() == versions[i % 3]


def test_second_writer_cannot_overwrite_pointer(spark, tmp_path):
    Folder(spark, tmp_path).create_text("pointer", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).create_text("pointer", "second")
    assert Folder(spark, tmp_path).read_text("pointer") == "first"


def test_append_once_matches_columns_by_name_and_skips_replayed_batch(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append_once(spark.sql("SELECT 1 AS a, 2 AS b"), MicroBatch("files", 0))
    initial_version = table.live()
    table.append_once(spark.sql("SELECT 4 AS b, 3 AS a"), MicroBatch("batches", 0))
    table.append_once(spark.sql("SELECT 1 AS a, 2 AS b"), MicroBatch("files", 0))
    assert collect_sorted_tuples(table.read()) == [(1, 2), (3, 4)]
    assert collect_sorted_tuples(table.added_since(initial_version)) == [(3, 4)]


def test_history_extend_deduplicates_against_existing_and_base_rows(spark, tmp_path):
    schema = record(id=BIGINT, name=STRING, loaddate=TIMESTAMP)

    def make_load_df(load_date, *rows):
        return spark.createDataFrame([(*row, at(load_date)) for row in rows], schema)

    make_load_df("2024-01-01", (1, "old"), (None, "keyless")).write.parquet(
        str(tmp_path / "base")
    )
    base_files = sorted((tmp_path / "base").iterdir())
    history = HistoryTable(spark, tmp_path / "history", schema, "id")
    history.start_from(tmp_path / "base")

    added_df = history.extend(
        make_load_df("2024-01-02", (1, "new"), (1, "new"), (None, "keyless"))
    )
    assert collect_sorted_tuples(added_df) == [(1, "new", at("2024-01-02"))]
    assert (
        collect_sorted_tuples(
            history.extend(make_load_df("2024-01-03", (1, "old"), (1, "new")))
        )
        == []
    )
    assert history.read().count() == 3
    assert (
        len(history.live().folders) == len(list_data_folders(tmp_path / "history")) == 1
    )
    assert sorted((tmp_path / "base").iterdir()) == base_files


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_CHANGE_FOLDERS", 2)
    table = KeyedTable(spark, tmp_path, ["id"])
    upserts = [
        [(1, "a"), (1, "b"), (2, "a"), (None, "a")],
        [(1, "c")],
        [(None, "d")],
        [(3, "e")],
    ]
    for rows in upserts:
        table.upsert(spark.createDataFrame(rows, "id int, name string"))

    assert collect_sorted_tuples(table.read()) == [
        (None, "d"),
        (1, "c"),
        (2, "a"),
        (3, "e"),
    ]
    assert collect_sorted_tuples(
        table.read(KeyFilter(spark.sql("SELECT 1 AS id"), ["id"]))
    ) == [(1, "c")]
    assert len(table.live().folders) == 2


def test_deleted_key_stays_deleted_until_reinserted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_CHANGE_FOLDERS", 1)
    table = KeyedTable(spark, tmp_path, ["id"])

    def upsert_and_read(*rows):
        table.upsert(
            spark.createDataFrame(rows, f"id int, {incremental.REMOVED} boolean")
        )
        return collect_sorted_tuples(table.read())

    assert upsert_and_read((1, None), (2, False)) == [(1,), (2,)]
    assert upsert_and_read((1, True)) == upsert_and_read((3, True)) == [(2,)]
    assert upsert_and_read((1, False)) == [(1,), (2,)]


def test_summary_aggregates_each_batch_exactly_once_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_CHANGE_FOLDERS", 1)
    summary = SummaryTable(
        spark,
        tmp_path,
        ["key"],
        lambda df: df.groupBy("key").sum("laps").toDF("key", "laps"),
    )

    def merge_batch(batch_id, *rows, stream="feed"):
        batch_df = spark.createDataFrame(rows, "key bigint, laps bigint")
        return collect_sorted_tuples(
            summary.absorb(batch_df, MicroBatch(stream, batch_id))
        )

    assert merge_batch(0, (1, 5), (1, 5), (2, 7), (None, 1)) == [
        (None, 1),
        (1, 10),
        (2, 7),
    ]
    assert merge_batch(1, (1, 1)) == merge_batch(1, (1, 1)) == [(1, 11)]
    assert (
        merge_batch(2, (None, 2), (2, 1))
        == merge_batch(2, (None, 2), (2, 1))
        == [(None, 3), (2, 8)]
    )
    assert len(summary.live().folders) == 2
    assert merge_batch(0, (1, 5), stream="feed without its checkpoint") == [(1, 5)]


def test_replaced_version_stays_readable_until_its_grace_period_ends(
    spark, tmp_path, monkeypatch
):
    def open_table_at(hour):
        monkeypatch.setattr(tables, "time", SimpleNamespace(time=lambda: hour * 3600))
        return Table(spark, tmp_path, keep_replaced=True)

    first_version_df = open_table_at(0).publish(make_numbers_df(spark, 1))
    open_table_at(10).publish(make_numbers_df(spark, 2, 2))
    open_table_at(11).publish(make_numbers_df(spark, 3, 3, 3, 3))
    open_table_at(11).expire(timedelta(hours=2))
    assert collect_sorted_tuples(first_version_df) == [(1,)]
    for hour, expected_row_count in [(11, 7), (12, 6), (13, 4), (99, 4)]:
        open_table_at(hour).expire(timedelta(hours=2))
        assert open_table_at(hour).stored_rows() == expected_row_count


def test_expire_preserves_previous_version_pending_builds_and_unmanaged_folders(
    spark, tmp_path
):
    table = Table(spark, tmp_path, keep_replaced=True)
    for value in range(3):
        table.publish(make_numbers_df(spark, value), keep_previous=True)
    pending_version = table.build(make_numbers_df(spark, 3))
    make_numbers_df(spark, 4).write.parquet(str(tmp_path / "rows-of-someone-else"))

    table.expire(timedelta(0))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "rows-*"))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    table.roll_back()
    assert collect_sorted_tuples(table.read()) == [(1,)]
    table.swap(pending_version)
    assert collect_sorted_tuples(table.read()) == [(3,)]


def test_expired_version_from_another_run_is_listed_but_not_deleted(spark, tmp_path):
    table = Table(spark, tmp_path, keep_replaced=True)
    table.publish(make_numbers_df(spark, 1))
    (first_run_folder,) = list_data_folders(tmp_path)
    with separate_run():
        table.publish(make_numbers_df(spark, 2))
        table.expire(timedelta(0))
    assert table.expired_locations(timedelta(0)) == [str(first_run_folder)]
    assert table.expired_locations(timedelta(days=1)) == []
