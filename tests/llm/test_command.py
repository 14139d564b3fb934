"""Tests that the CLI writes query results and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from gridledger.llm.__main__ import QUERIES
from gridledger.llm.command import store


def test_store_writes_result_and_fails_if_output_exists(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "texts")
    store(QUERIES, ["page_main_texts", data_dir, output_dir], spark)
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    assert spark.read.parquet(output_dir).count() == pages_df.count()
    with pytest.raises(AnalysisException, match="already exists"):
        store({"only": QUERIES["page_main_texts"]}, [data_dir, output_dir], spark)
