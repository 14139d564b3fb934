"""Storage layout for tables, quarantines and checkpoints under a single root folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger.functions.names import quoted
from gridledger.schemas.results import RESULT_HISTORY
from gridledger.sources.folders import Folder
from gridledger.sources.incremental import (
    HistoryTable,
    KeyedTable,
    LookupTable,
    SummaryTable,
)
from gridledger.sources.inputs import INPUT_SCHEMAS, read_input
from gridledger.sources.scratch import new_scratch_location
from gridledger.sources.tables import JsonTable, Table

# Warehouse areas exposed to SQL, mapped to the view name template for their tables.
_VIEW_NAME_TEMPLATES = {
    "tables": "{}",
    "keyed": "{}",
    "history": "{}_history",
    "summary": "{}_summary",
    "index": "{}_index",
    "quarantine": "quarantined_{}",
    "archive": "archived_{}",
}


class Warehouse:
    """The folder layout of a warehouse. Without a ``root``, it uses scratch space for a dry run.

    With ``keep_replaced``, replaced versions of published tables are retained until expired.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, keep_replaced: bool = False
    ):
        self.spark = spark
        self.keep_replaced = keep_replaced
        self.root = str(root or new_scratch_location(spark, "warehouse")).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a table that is fully overwritten on each publish."""
        return Table(
            self.spark, f"{self.root}/tables/{name}", keep_replaced=self.keep_replaced
        )

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table of rejected input and the rejection reasons."""
        return self._table(f"quarantine/{name}")

    def quarantine_by(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a quarantine table that is deduplicated by ``key``."""
        return KeyedTable(self.spark, f"{self.root}/quarantine/{name}", key)

    def archive(self, name: str) -> Table:
        """Return an archive table of the files whose rows were committed, with their raw text."""
        return self._table(f"archive/{name}")

    def keyed_table(
        self, name: str, key: Sequence[str], schema: StructType | None = None
    ) -> KeyedTable:
        """Return a table that is maintained by upserts on ``key``."""
        return KeyedTable(self.spark, f"{self.root}/keyed/{name}", key, schema)

    def summary(
        self,
        job: str,
        group_cols: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> SummaryTable:
        """Return the table that holds a streaming job's aggregation state."""
        return SummaryTable(
            self.spark, f"{self.root}/summary/{job}", group_cols, aggregate
        )

    def index(self, name: str, schema: StructType, sort_by: str) -> LookupTable:
        """Return a narrow index table for lookups into a wide input."""
        return LookupTable(self.spark, f"{self.root}/index/{name}", schema, sort_by)

    def history(self, name: str, schema: StructType, entity_col: str) -> HistoryTable:
        """Return an append-only table of record versions."""
        return HistoryTable(
            self.spark, f"{self.root}/history/{name}", schema, entity_col
        )

    def result_history(self) -> HistoryTable:
        """Return the history table of race results."""
        return self.history("results", RESULT_HISTORY, "subsession_id")

    def progress(self, job: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/progress/{job}"

    def landing_folder(self, name: str) -> str:
        """Return the landing path of a fetched dataset."""
        return f"{self.root}/landing/{name}"

    def landing(self, name: str, schema: StructType) -> JsonTable:
        """Return the JSON landing table of a dataset."""
        return JsonTable(self.spark, self.landing_folder(name), schema)

    def inputs(self, data_dir: str) -> dict[str, DataFrame]:
        """Read the inputs in ``data_dir``, preferring the warehouse's history and serving table."""
        folder = Folder(self.spark, data_dir)
        input_names = [name for name in INPUT_SCHEMAS if folder.has(f"{name}.parquet")]
        warehouse_tables = {
            "result_history": self.result_history(),
            "serve_results": self.table("serve_results"),
        }
        return {
            name: read_input(self.spark, data_dir, name) for name in input_names
        } | {
            name: table.read()
            for name, table in warehouse_tables.items()
            if table.exists()
        }

    def stored_tables(self) -> dict[str, Table]:
        """Return every existing table, history, quarantine and archive, keyed by SQL view name."""
        tables = {}
        for area, name_template in _VIEW_NAME_TEMPLATES.items():
            folder = Folder(self.spark, f"{self.root}/{area}")
            for name in folder.names():
                table = Table(self.spark, folder.child(name))
                if key := table.live().key:
                    table = KeyedTable(self.spark, folder.child(name), key)
                if table.exists():
                    tables[name_template.format(name)] = table
        return tables

    def register_views(self) -> list[str]:
        """Register each stored table's live version as a temp view and return the view names."""
        tables = self.stored_tables()
        for name, table in tables.items():
            table.read().createOrReplaceTempView(quoted(name))
        return list(tables)

    def _table(self, path: str) -> Table:
        return Table(self.spark, f"{self.root}/{path}")
