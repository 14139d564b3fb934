"""Five-stage ``gridledger.llm`` pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written as Parquet to the shared checkpoint directory and read back, so losing an executor
recomputes at most the current stage. Every stage except the last preserves its input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.command import store
from gridledger.llm.duplicates import NearDuplicateDetector
from gridledger.llm.language import fit_language_model
from gridledger.llm.mixing import TemperatureMix, estimate_token_count
from gridledger.llm.packing import CurvePacker
from gridledger.llm.surrogates import replace_personal_data
from gridledger.llm.tasks import read_table, materialize_and_free_shuffle
from gridledger.sources.scratch import release_staged_tables

# Downsample large sources instead of upsampling small ones, because copies of a document would be
# packed next to each other.
MIX = TemperatureMix(budget_share=0.8, max_epochs=1.0)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the words.

    The model is trained on rows where ``lang`` is set. Null texts and texts with no letters are
    dropped. Duplicate rows are either all kept or all dropped.
    """
    return fit_language_model(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity on five-word shingles, keeping the lowest id in each group.

    Texts with no words and rows with a null id are never grouped and are kept. Exact duplicate rows
    are reduced to one.
    """
    return NearDuplicateDetector().deduplicate(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets. No rows are dropped, and rows with neither are unchanged."""
    return replace_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words without replacement, balancing sources as evenly as possible.

    Rows are sampled whole and unmodified. A null source is treated as its own source, and a null or
    empty text counts as one token.
    """
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return MIX.draw(nested_df, estimate_token_count("row.text")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack documents into 4096-token sequences. A null text yields only the end token."""
    return CurvePacker().pieces(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    staged_dfs = []
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
        release_staged_tables(*staged_dfs)
        staged_dfs = [docs]
    return docs


if __name__ == "__main__":
    store({"pipeline": run})
