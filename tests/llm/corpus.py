"""Small synthetic text corpora for tests."""

import re
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ka ke ki ko ta te ti to na ni no ma mi mo sa su".split(),
    "bb": "brz dra gru pfl str chw öl ür eng ach ung heit ver zu".split(),
    "cc": "да же ли по ст ов ни ра ко ть вы бы".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    anchor block blocks component_id count digest document epoch home hub ids kept kind label line
    matches middle n_tokens node place progress replacements root routes row score size slot start
    value version weight
""".split()


def generate_words(seed, count, lang="aa"):
    """Generate a deterministic list of words in a synthetic language."""
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="aa"):
    """Generate a deterministic string of space-separated synthetic words."""
    return " ".join(generate_words(seed, count, lang))


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls, blank and very long texts, a very long word, non-Latin scripts, boundary IDs and duplicates.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x" * 70_000),
    (9005, generate_text("long", 220_000)),
    (9006, "Ünï cödé 字字字 🙂 \x00 İSTANBUL é ΟΔΟΣ end"),
    (9007, "1234 !!! ... — ©"),
    (9008, generate_text("twice", 40)),
    (9008, generate_text("twice", 40)),
    (9009, "again " * 500),
    (None, generate_text("no id", 40)),
    (None, None),
    (-(2**63), generate_text("lowest", 20)),
    (2**63 - 1, generate_text("highest", 20)),
]


def make_documents_table(rows):
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in padded_rows]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def with_conflicting_columns(df):
    """Add a string column for each of ``CONFLICTING_COLUMN_NAMES`` and one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def run_reference_sql(data_dir, table_name, sql):
    """Run DuckDB SQL against one Parquet table in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
