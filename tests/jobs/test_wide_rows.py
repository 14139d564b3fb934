"""Tests that jobs on wide result rows keep codegen methods small enough for JIT compilation."""

import json

import pytest

from gridledger.plans.ingest import loading
from gridledger.plans.warehouse import reporting
from tests.support import (
    at,
    make_input_df,
    make_header_row,
    make_race_row,
    make_result_document,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(("chosen", "used"), [(None, 8000), (30_000, 30_000)])
def test_ingest_sets_codegen_limit_only_if_unset_and_restores_conf(
    untuned_warehouse, method_limits, tmp_path, chosen, used
):
    conf = untuned_warehouse.spark.conf
    if chosen:
        conf.set("spark.sql.codegen.hugeMethodLimit", chosen)
    original_conf = conf.getAll
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "a.json").write_text(
        json.dumps([make_result_document(1, {"cust_id": 7})])
    )
    receipts_df = loading.ingest_with_receipts(
        untuned_warehouse, landing_dir, at("2025-01-06")
    )
    assert collect_sorted_tuples(receipts_df, "status", "appended_rows") == [("ok", 1)]
    assert method_limits == {used}
    assert conf.getAll == original_conf


def test_publish_sets_codegen_limit_and_restores_conf(untuned_warehouse, method_limits):
    spark = untuned_warehouse.spark
    original_conf = spark.conf.getAll
    history_df = make_input_df(
        spark, "result_history", [make_race_row(1, 7, newi_rating=1400)]
    )
    headers_df = make_input_df(
        spark, "session_headers", [make_header_row(1, at("2024-01-01"))]
    )
    reporting.publish_reporting_tables(untuned_warehouse, headers_df, history_df)
    assert collect_sorted_tuples(
        untuned_warehouse.table("serve_results").read(), "newi_rating"
    ) == [(1400,)]
    assert method_limits == {8000}
    assert spark.conf.getAll == original_conf
