"""Warehouse storage layout: each table is stored in the directory ``<root>/<layer>/<name>``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from motorlake.session import new_work_folder
from motorlake.sources.folders import Folder
from motorlake.sources.tables import Table

LAYERS = ("bronze", "silver", "gold", "state")


@dataclass(frozen=True)
class Warehouse:
    """A catalog of the tables stored under one root path."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in the cluster's shared directory if no root is given."""
        return cls(spark, root or new_work_folder(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        """Return the table ``name`` in the given layer."""
        return Table(self.spark, f"{self.root.rstrip('/')}/{layer}/{name}")

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by ``<layer>_<name>``."""
        tables_by_name = {
            f"{layer}_{name}": self.table(layer, name)
            for layer in LAYERS
            for name in sorted(Folder(self.spark, f"{self.root}/{layer}").names())
        }
        return {name: table for name, table in tables_by_name.items() if table.exists()}

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view, named by its key in ``tables``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def bronze(self, name: str) -> Table:
        """Return a bronze table: raw records as delivered."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return a silver table: validated records, or the audit trail of invalid ones."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return a gold table: a dimension, fact table, report or model."""
        return self.table("gold", name)

    def state(self, name: str) -> Table:
        """Return a state table: internal job state persisted between runs."""
        return self.table("state", name)
