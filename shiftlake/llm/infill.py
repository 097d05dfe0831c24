"""Rearrange documents so that a model learns to fill in their middle.

A text is cut between lines into prefix, middle and suffix, and written with the middle last:
either prefix, suffix, middle (psm) or suffix, prefix, middle (spm). Cuts and forms follow from a
hash of the document's id, so every run and every retry gives the same result. Texts are handled
as Arrow arrays: a batch's lines lie in one flat array beside the rows that they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import offsets_of, text_slices

SEED = 7
# Percentages: documents to rearrange, and those of them that begin with the suffix.
RATE, SUFFIX_FIRST = 100, 50
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# A form's three pieces in order, as indices of (prefix, middle, suffix), and their marks.
ORDER = {PSM: ((0, 2, 1), (PREFIX, SUFFIX, MIDDLE)), SPM: ((2, 0, 1), (SUFFIX, PREFIX, MIDDLE))}


def draws(key: Column, seed: int = SEED) -> list[Column]:
    """Four numbers below 2 ** 32 that follow from ``seed`` and ``key``; a null key counts as ''."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of all texts, each with its line feed, and the row of each."""
    split = pc.split_pattern(texts, "\n")
    flat, rows = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    last = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    flat = pc.binary_join_element_wise(flat, pc.if_else(pa.array(last), "", "\n"), "")
    # What follows a text's last line feed is a line only if it holds something.
    real = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(real), rows[real.to_numpy(zero_copy_only=False)]


def _joined(lines: pa.Array, rows: np.ndarray, count: int) -> pa.Array:
    """One text for each of ``count`` rows from its lines, in order."""
    offsets = pa.array(offsets_of(np.bincount(rows, minlength=count)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "")


def _by_form(forms: np.ndarray, build) -> pa.Array:
    """``build(form, its rows)`` for every form that occurs, back in the order of the rows."""
    parts, places = [pa.array([], pa.string())], [np.zeros(0, np.int64)]
    for form in (PLAIN, PSM, SPM):
        rows = np.flatnonzero(forms == form)
        if len(rows):
            parts.append(build(form, rows))
            places.append(rows)
    return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(places))))


def rearranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, chosen: np.ndarray, suffix_first: np.ndarray) -> dict:
    """Columns ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of the given texts."""
    lines, rows = _lines(texts)
    units = np.bincount(rows, minlength=len(texts))
    cuts = np.sort([first % (units + 1), second % (units + 1)], axis=0)
    ordinal = np.arange(len(rows)) - offsets_of(units)[rows]
    role = (ordinal >= cuts[0][rows]).astype(int) + (ordinal >= cuts[1][rows])
    pieces = [_joined(lines.filter(pa.array(role == r)), rows[role == r], len(texts)) for r in range(3)]

    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
    forms = np.where((units == 0) | marked | ~chosen, PLAIN, np.where(suffix_first, SPM, PSM))

    def build(form: str, held: np.ndarray) -> pa.Array:
        at = pa.array(held)
        if form == PLAIN:
            return texts.take(at)
        order, marks = ORDER[form]
        return pc.binary_join_element_wise(*[x for i, mark in zip(order, marks) for x in (mark, pieces[i].take(at))], "")

    def chars(piece: pa.Array) -> pa.Array:
        return pc.if_else(pa.array(forms == PLAIN), None, pc.utf8_length(piece).cast(pa.int64()))

    return {"n": pa.array(units, pa.int64()), "form": pa.array(forms.tolist(), pa.string()), "prefix_chars": chars(pieces[0]),
            "middle_chars": chars(pieces[1]), "output": _by_form(forms, build)}


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that ``rearranged`` was given, from its outputs and forms alone."""

    def build(form: str, held: np.ndarray) -> pa.Array:
        rest = outputs.take(pa.array(held))
        if form == PLAIN:
            return rest
        order, marks = ORDER[form]
        found = {}
        rest = pc.binary_replace_slice(rest.cast(pa.binary()), 0, len(marks[0]), b"").cast(pa.string())
        # A marked text is never rearranged, so the first mark of each kind is the only one.
        for piece, mark in zip(order, (*marks[1:], None)):
            halves = pc.split_pattern(rest, mark, max_splits=1) if mark else None
            found[piece] = pc.list_element(halves, 0) if mark else rest
            rest = pc.list_element(halves, 1) if mark else None
        return pc.binary_join_element_wise(found[0], found[1], found[2], "")

    return _by_form(forms, build)


def fill_in_middle(df: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of those as spm. An
    empty or null text, and one that holds a mark itself, stays as it is: its form is plain and has
    no piece lengths. Rows of the same key and text have the same result. A text of any length is
    held by one task, as Spark holds it.
    """
    first, second, third, fourth = draws(F.col(key), seed)
    rows = df.select(
        F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        first.alias("first"), second.alias("second"), (third % 100 < rate).alias("chosen"), (fourth % 100 < suffix_first).alias("spm"),
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                part = batch.slice(low, high - low)
                numbers = [part.column(c).to_numpy(zero_copy_only=False) for c in ("first", "second", "chosen", "spm")]
                yield pa.RecordBatch.from_pydict({"key": part.column("key"), **rearranged(part.column("text"), *numbers)})

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(rearrange, schema).withColumnRenamed("key", key)


def restore_texts(df: DataFrame) -> DataFrame:
    """``df`` (columns ``form`` and ``output`` among others) with ``restored``, the text before it was rearranged."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("output")):
                part = batch.slice(low, high - low)
                texts = restored(part.column("output"), part.column("form").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "restored"])

    return df.mapInArrow(restore, df.withColumn("restored", F.lit("").cast("string")).schema)


def infill_report(df: DataFrame) -> DataFrame:
    """Per document: lines, form and piece lengths, and hashes of the output and of the text restored from it."""
    return restore_texts(fill_in_middle(df)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
