"""Joins against derived tables whose size is checked before broadcasting.

Derived lookup sets (group statistics, exclusion lists) are usually tiny, but
their size is not bounded by construction: an exclusion list grows with the
number of entries. They are therefore written to the shared checkpoint folder
(which also cuts lineage, so the large scan that produced them is not re-run),
counted, and broadcast only when the count is under a limit. Beyond it the
join is a regular shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlake.session import checkpoint_root

# Largest derived side that is broadcast to every executor: at most this many
# rows, and at most this many bytes as measured over its values.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def value_bytes(name: str, dtype: T.DataType) -> Column:
    """Bytes that one value of column ``name`` takes: texts and nested values by their content."""
    column = F.col(f"`{name}`")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 16 + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return 16 + 2 * F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return F.lit(16 if isinstance(dtype, T.DecimalType) else 8)


@dataclass
class Sized:
    """A materialised DataFrame with its exact row count and the measured bytes of its values."""

    df: DataFrame
    rows: int
    limit: int = BROADCAST_ROW_LIMIT
    bytes: int = 0

    @property
    def small(self) -> bool:
        return self.rows <= self.limit and self.bytes <= BROADCAST_BYTE_LIMIT

    def side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint when its checked size allows it."""
        return F.broadcast(self.df) if self.small else self.df


def materialize(df: DataFrame, partition_by=()) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage (later plans start from the written table) with a
    single job, and the table survives the loss of the executors that wrote it.
    ``partition_by`` lays the table out by those columns so readers prune.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def sized(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> Sized:
    """Materialise ``df`` in the shared checkpoint folder, count it and measure its values."""
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    width = sum((value_bytes(f.name, f.dataType) for f in stored.schema.fields), F.lit(8))
    found = stored.agg(F.count("*").alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return Sized(stored, found["rows"], limit, found["bytes"])
