"""Pack tokenised documents into sequences of fixed length by concatenating and cutting.

All documents form one stream of tokens, cut every ``length`` tokens, so only the last
sequence can be short. The first pass writes each document's tokens with the number of tokens
before it in its partition; prefix sums over the partitions' totals (a row a partition) turn
that into its place in the whole stream. The second pass cuts documents at the sequences'
borders, each without looking at any other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm.arrays import binary_array, text_slices
from shiftlake.llm.bpe import encode_texts, merges_file_model
from shiftlake.session import new_run_folder

SEQUENCE_TOKENS = 1024


def tokenize(df: DataFrame, model: dict, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write and reread every document's ids and ``end_id`` (``ids``, 32-bit little-endian values).

    ``part`` and ``before`` place a document: the partition that read it and the tokens before
    it there. A null text is an empty one, which has ``end_id`` alone.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                rows = batch.slice(low, high - low)
                ids, at = encode_texts(shared.value, [t or "" for t in rows.column(1).to_pylist()])
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(rows), part)), pa.array(before + at[:-1]), pa.array(np.diff(at)),
                     binary_array(ids.view(np.uint8), at * 4)],
                    ["key", "part", "before", "doc_tokens", "ids"],
                )
                before += int(at[-1])

    chosen = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {chosen.schema['key'].dataType.simpleString()}, part long, before long, doc_tokens long, ids binary"
    path = new_run_folder(spark, "tokens")
    chosen.mapInArrow(run, schema).withColumnRenamed("key", key).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pack(tokens: DataFrame, length: int = SEQUENCE_TOKENS, key: str = "doc_id") -> DataFrame:
    """Cut what ``tokenize`` returns into pieces of sequences.

    A row a piece: ``start`` counts its document's tokens before it, ``sequence_id`` and
    ``offset`` place it, ``piece`` holds its ids as ``ids`` does. No documents, no pieces.
    """
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row for each partition of the input, whatever the number of documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))

    def piece(sequence):
        begin = F.greatest(F.col("first"), sequence * length)
        end = F.least(F.col("first") + F.col("doc_tokens"), (sequence + 1) * length)
        start = begin - F.col("first")
        return F.struct(
            start.alias("start"), (end - begin).alias("length"), sequence.alias("sequence_id"),
            (begin - sequence * length).alias("offset"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("piece"),
        )

    borders = F.sequence(F.floor(F.col("first") / length), F.floor((F.col("first") + F.col("doc_tokens") - 1) / length))
    return placed.select(key, "doc_tokens", F.inline(F.transform(borders, piece)))


def packed_documents(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents by the merges of a public tokenizer, each ended by token 0."""
    model = merges_file_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(tokenize(df, model, end_id=0)).select(
        "doc_id", "start", "length", F.crc32("piece").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
