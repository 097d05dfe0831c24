"""Place rows in shards by a lookup table that the shards fill by turns.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming its best free slot, until the table is full: all get the same
number of slots, give or take one, and a shard that joins or leaves moves few other slots.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime; the table's size is fixed, whatever the number of rows.
TABLE_SLOTS = 65_537
SHARDS = 256


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The shard's index for each slot; ``slots`` is a prime over the number of shards."""
    if not shards or len(shards) >= slots:
        raise ValueError("give at least one shard, and fewer shards than slots")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names repeat")

    def number(name: str, use: str) -> int:
        return int.from_bytes(hashlib.blake2b(f"{use}:{name}".encode(), digest_size=8).digest(), "big")

    place = [number(s, "offset") % slots for s in shards]
    step = [number(s, "skip") % (slots - 1) + 1 for s in shards]
    table, left = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            left -= 1
            if not left:
                return table


def assign_shards(df: DataFrame, shards: list[str], key: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """``df`` with ``slot`` and ``shard``, which depend on the row's key alone.

    Rows whose key is null share one slot; equal keys share a shard.
    """
    table = fill_table(shards, slots)
    rows = df.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(table)], "slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return df.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(rows), "slot")


def write_shards(df: DataFrame, path: str, shards: list[str], key: str = "doc_id", files: int = 8) -> None:
    """Write a folder for each shard, of up to ``files`` files, so that no shard is one task's work."""
    part = F.pmod(F.xxhash64(F.lit("file"), F.col(key)), F.lit(files))
    assign_shards(df, shards, key).repartition("shard", part).write.partitionBy("shard").parquet(path)


def document_shards(df: DataFrame) -> DataFrame:
    """The slot and shard of every document, for ``SHARDS`` shards."""
    return assign_shards(df.select("doc_id"), [f"shard-{i:04d}" for i in range(SHARDS)]).select("doc_id", "slot", "shard")
