"""Remove lines that many documents share.

Hashes of long lines are range-partitioned and sorted by document and position, so that first
occurrences stream past in order and a line that a third of all documents hold is spread over
many tasks. Per document a sparse bitmap of its dropped lines comes back, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm.expressions import WORD_SPACE, ascii_lower, let, lines_of, unused_name
from shiftlake.operators.joins import materialize, sized

LEAST_LENGTH, LEAST_DOCUMENTS = 40, 5


def line_bitmaps(df: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``dropped``: an array of (word, bits), bit b of word w for line 64 * w + b.

    Lines are compared without white space at their ends and with A-Z as a-z. A line of at least
    ``least_length`` code points in at least ``least_documents`` documents is dropped from all but
    the largest ``key``. Documents that lose nothing have no row, nor have those without a key,
    which lose no lines. Rows of the same key are copies of one document.
    """
    line = ascii_lower(F.btrim("line", F.lit(WORD_SPACE)))
    lines = df.select(F.col(key).alias("key"), F.posexplode(lines_of(F.col(text).cast("string"))).alias("place", "line"))
    long_lines = lines.where(F.char_length(F.btrim("line", F.lit(WORD_SPACE))) >= least_length)
    hashed = long_lines.select(F.xxhash64(line).alias("mark_a"), F.xxhash64(F.lit(1), line).alias("mark_b"), "key", "place")
    ordered = hashed.repartitionByRange("mark_a", "mark_b", "key").sortWithinPartitions("mark_a", "mark_b", "key", "place")
    # This window finds its rows where the range partitions have put them, in order.
    place = F.row_number().over(Window.partitionBy("mark_a", "mark_b", "key").orderBy("place"))
    seen = materialize(ordered.withColumn("first", place == 1))
    documents = seen.where("first").groupBy("mark_a", "mark_b").agg(F.count("*").alias("documents"), F.max("key").alias("keeper"))
    shared = sized(documents.where(F.col("documents") >= least_documents).select("mark_a", "mark_b", "keeper"))
    lost = seen.join(shared.side(), ["mark_a", "mark_b"]).where("key <> keeper")
    words = lost.groupBy("key", F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    return words.groupBy("key").agg(F.collect_list(F.struct("word", "bits")).alias("dropped")).withColumnRenamed("key", key)


def drop_lines(df: DataFrame, bitmaps: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``df`` with the bitmaps' lines taken out of ``text``, ``n_lines`` before that and ``n_dropped``.

    The lines that stay are joined by line feeds. A null text stays null, as one empty line.
    Columns of ``df`` named as the two counts are replaced by them.
    """
    df = df.drop("n_lines", "n_dropped")
    dropped, own = unused_name(df, "dropped"), unused_name(df, "marked")
    bits = F.transform(dropped, lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w["bits"], b) == 1), lambda b: (w["word"] * 64 + b).cast("int")
    ))
    lines = lines_of(F.col(text).cast("string"))

    def kept(held):
        places = F.array_except(F.sequence(F.lit(0), F.size(held) - 1), F.flatten(bits))
        return F.array_join(F.transform(places, lambda place: held[place]), "\n")

    marks = sized(bitmaps.select(F.col(key).alias(own), F.col("dropped").alias(dropped))).side()
    joined = df.join(marks, F.col(key) == F.col(own), "left")
    count = F.aggregate(dropped, F.lit(0).cast("long"), lambda total, w: total + F.bit_count(w["bits"]))
    return joined.select(
        *[F.when(F.col(dropped).isNull(), F.col(c)).otherwise(let(lines, kept)).alias(c) if c == text else F.col(c) for c in df.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(count, F.lit(0)).alias("n_dropped"),
    )


def line_report(df: DataFrame) -> DataFrame:
    """Per document: its lines, how many of them are dropped, and a hash of the rest."""
    texts = df.select("doc_id", "text")
    cleaned = drop_lines(texts, line_bitmaps(texts))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
