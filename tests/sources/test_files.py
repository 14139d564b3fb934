"""Tests for file formats, landing folders and scratch space. Malformed files are synthetic."""

from types import SimpleNamespace

import pytest

from gridledger.schemas.types import BIGINT, STRING, record
from gridledger.sources import scratch
from gridledger.sources.feeds import read_landed_files
from gridledger.sources.formats import read_files, read_json, write_json
from tests.support import assert_same_rows, at, settings, collect_sorted_tuples

ID_NAME_SCHEMA = record(id=BIGINT, name=STRING)


def test_json_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (
            ' "a"\\\n\r\t\U0001f3c1 ',
            at("1969-12-31 23:59:59.000001"),
            float("nan"),
            [],
            (None,),
        ),
        ("", at("2024-10-05 16:45"), 0.1 + 0.2, [None, 2**63 - 1], None),
        (None, None, None, None, None),
    ]
    schema = "text string, moment timestamp, price double, ids array<bigint>, map struct<a:int>"
    source_df = spark.createDataFrame(rows, schema)
    write_json(source_df, str(tmp_path / "records"))
    assert_same_rows(
        read_json(spark, source_df.schema, str(tmp_path / "records")), source_df
    )


def test_read_files_matches_glob_and_infers_format_from_extension(spark, tmp_path):
    (tmp_path / "1-weeks.json").write_text(
        '[\n {"name": "a", "id": 1},\n {"id": 2, "new": 0}\n]'
    )
    (tmp_path / "2-weeks.json").write_text('{"id": 3}')
    (tmp_path / "1-season.json").write_text('{"id": 4}')
    (tmp_path / "more.jsonl").write_text('{"id": 5}\n{"id": 6}\n')
    spark.sql("SELECT 'b' AS name, 0 AS new, 7L AS id").write.parquet(
        str(tmp_path / "batch")
    )

    weeks_df = read_files(spark, ID_NAME_SCHEMA, f"{tmp_path}/*-weeks.json")
    assert collect_sorted_tuples(weeks_df) == [(1, "a"), (2, None), (3, None)]
    assert collect_sorted_tuples(read_files(spark, None, f"{tmp_path}/*.jsonl")) == [
        (5,),
        (6,),
    ]
    assert collect_sorted_tuples(
        read_files(spark, ID_NAME_SCHEMA, f"{tmp_path}/batch/*.parquet")
    ) == [(7, "b")]
    with pytest.raises(ValueError, match="does not end in"):
        read_files(spark, ID_NAME_SCHEMA, f"{tmp_path}/*.xml")


def test_malformed_file_raises_unless_skip_malformed_is_set(spark, tmp_path):
    (tmp_path / "good.json").write_text('[{"id": 1}]')
    (tmp_path / "bad.json").write_text("<html>")
    pattern = f"{tmp_path}/*.json"
    assert collect_sorted_tuples(
        read_files(spark, ID_NAME_SCHEMA, pattern, skip_malformed=True)
    ) == [(1, None)]
    with pytest.raises(Exception, match="bad.json"):
        read_files(spark, ID_NAME_SCHEMA, pattern).collect()


def test_landed_files_keep_their_relative_paths(spark, tmp_path):
    (tmp_path / "held").mkdir()
    (tmp_path / "held" / "b.json").write_text("[]")
    (tmp_path / "a 1%.json").write_text('["é"]', encoding="utf-8")
    assert collect_sorted_tuples(
        read_landed_files(spark, str(tmp_path)), "path", "body"
    ) == [
        ("results/a 1%.json", '["é"]'),
        ("results/held/b.json", "[]"),
    ]


def test_stage_writes_to_checkpoint_dir_and_is_idempotent(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        staged_df = scratch.stage(spark.range(3))
        assert all(str(tmp_path) in path for path in staged_df.inputFiles())
        assert scratch.stage(staged_df) is staged_df


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
