"""Archive tables stored as Parquet, one dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Entry tables of the macromolecule archive, with their stored names.
ARCHIVE_TABLES = (
    "atom_chem_shift",
    "entry",
    "chem_comp",
    "chem_comp_bond",
    "entity",
    "software",
    "vendor",
    "task",
)
TRACKING_TABLES = ("entrylog", "logtable")
CENSUS_TABLES = ARCHIVE_TABLES + TRACKING_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Archive:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
