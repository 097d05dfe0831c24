"""Prepare a corpus for training: five stages from raw documents to packed sequences.

``run(spark, root)`` reads ``<root>/documents.parquet`` (and ``labels.parquet``) and returns the
pieces of the packed sequences. Every stage takes all documents that the one before it kept;
each result is written to the session's checkpoint folder and read from there.

Documents may have further columns of any name, which every stage but the last hands on.
Documents without an id are cleaned, grouped and packed like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.llm.linededup import drop_lines, line_bitmaps
from shiftlake.llm.neardup import near_duplicates
from shiftlake.llm.packing import packed_documents
from shiftlake.llm.secretscan import mask_secrets
from shiftlake.llm.toxicity import fit, score
from shiftlake.operators.joins import materialize, sized
from shiftlake.sources.tables import read_table


def _bundled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name clashes with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _unbundled(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` as the text now has it."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return found.select(*[own[c] if c in own else F.col("others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score 0.5 or more; the labels teach the classifier and decide nothing else."""
    labels = read_table(spark, root, "labels").where("toxic is not null").select("doc_id", "toxic")
    return _unbundled(score(_bundled(docs), fit(docs, labels)).where("score < 0.5"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take long lines that five documents or more hold out of all but one of them."""
    return _unbundled(drop_lines(_bundled(docs), line_bitmaps(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of the smallest id of each group that shares four fifths of its five-word shingles.

    Rows are told apart by numbers of their own, so those that repeat an id or have none are
    grouped like all others. Documents without words are in no group; all of them stay.
    """
    # Written before they are used, so that a lost executor cannot number rows anew.
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")))
    found = near_duplicates(numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    members = materialize(found.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc.doc_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    gone = sized(members.select("row").join(members.groupBy("component_id").agg(first), "row", "left_anti"))
    return numbered.join(gone.side(), "row", "left_anti").select("doc.*")


def mask_document_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by their kind; all documents stay."""
    return _unbundled(mask_secrets(_bundled(docs)), docs)


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut all documents into the pieces of sequences of 1,024 tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_document_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
