"""Near-duplicate documents by a MinHash forest.

A document's signature is a sequence of steps, each a hash of a few minima over its shingles.
Every tree of the forest sorts the documents by the signature from another step on. Documents
with a common prefix, neighbours in that order, are a region and candidates for each other.
Regions start at a common depth. One that holds more unlike documents than a block takes is
deepened by a further step, in several orders at once so that no similar pair gets less
likely to meet, until it fits.

Within a region documents are compared on their full shingle sets, and only while they are in
different groups: a region of copies is settled by a few comparisons each. Before that a bitmap
of each set, a small part of its size, rules out the pairs that cannot link, so full sets move
only for documents that still have a possible partner. Only the links that join groups are returned. Documents with equal sets are one node from the start, so exact
copies never meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import binary_array, hash_spans, mix64, offsets_of, runs, spans, text_bytes, text_slices
from shiftlake.operators.components import connected_components
from shiftlake.operators.joins import materialize, sized

# A tree's regions share two steps, six minima: two documents with a similarity of 0.8 meet in
# some tree with a chance of 99.99 %.
TREES, STEPS, STEP_MINIMA = 32, 64, 3
# A region goes on in three orders for each step deeper: 0.8 ** 3 * 3 > 1, so pairs with a
# similarity of 0.8 keep meeting (99.9 %). Beyond the last level regions are compared whole.
ORDERS, LEVELS = 3, 12
# The trees of each pass; a later one takes only regions that still hold several groups.
PASSES = ((0, 2), (2, TREES))
# Documents and shingles compared by one task at a time, about.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text of fewer words is one shingle.

    A-Z count as a-z; words are separated by spaces and the control characters 9 to 13.
    """
    low = np.append(np.where((data >= 65) & (data <= 90), data + 32, data), 32).astype(np.uint8)
    first = np.zeros(len(low) + 1, bool)
    first[offsets] = True
    inside = ~((low == 32) | ((low >= 9) & (low <= 13)))
    starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | first[:-1]))
    ends = np.flatnonzero(inside & (np.append(~inside[1:], True) | first[1:])) + 1
    hashes = hash_spans(low, starts, ends - starts)
    at = np.searchsorted(starts, offsets)
    end = np.repeat(at[1:], np.diff(at))
    place = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    for step in range(words):
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * step + 3)) % 2**64 | 1)
        total += np.where(place + step < end, mix64(padded[step : step + len(hashes)] * factor), np.uint64(0))
    total = mix64(total)
    counts = np.diff(at)
    return [np.unique(total[a : a + max(min(n, 1), n - words + 1)]) for a, n in zip(at.tolist(), counts.tolist())]


def signature_steps(sets: list[np.ndarray]) -> np.ndarray:
    """The steps of each set's signature, one row for a set."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**31, STEPS * STEP_MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, STEPS * STEP_MINIMA, np.uint32)
    starts = offsets_of(np.array([len(s) for s in sets]))[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    steps = np.zeros((STEPS, len(sets)), np.uint64)
    for k, (factor, shift) in enumerate(zip(factors, shifts)):
        least = np.minimum.reduceat(values * factor + shift, starts)
        steps[k // STEP_MINIMA] = mix64(steps[k // STEP_MINIMA] + least + np.uint64(1))
    return (steps.T >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signed(df: DataFrame, words: int) -> DataFrame:
    """Per (key, text) row the size of its set, 128 bits that stand for the set, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                sets = shingle_sets(*text_bytes(part.column(1)), words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                marks = np.zeros((2, len(sets)), np.uint64)
                steps = np.zeros((len(sets), STEPS), np.int32)
                if len(full):
                    held = [sets[i] for i in full]
                    flat, at = np.concatenate(held), offsets_of(sizes[full])[:-1]
                    marks[0, full] = mix64(np.add.reduceat(mix64(flat), at))
                    marks[1, full] = mix64(np.add.reduceat(mix64(flat ^ np.uint64(0x5555555555555555)), at))
                    steps[full] = signature_steps(held)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, steps.size + 1, STEPS, np.int32)), pa.array(steps.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), *(pa.array(m.view(np.int64)) for m in marks), lists],
                    ["key", "n_shingles", "mark_a", "mark_b", "steps"],
                )

    return df.mapInArrow(run, "key long, n_shingles long, mark_a long, mark_b long, steps array<int>")


def set_bitmaps(flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of each set by the low bits of its hashes, and the bitmaps' offsets, in bytes.

    A bitmap has two to four bits for each hash, 64 at least, and a power of two in all.
    """
    bits = np.maximum(64, 2 ** np.ceil(np.log2(2 * np.maximum(sizes, 1))).astype(np.int64))
    offsets = offsets_of(bits)
    held = np.zeros(offsets[-1], bool)
    held[np.repeat(offsets[:-1], sizes) + (flat & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)] = True
    return np.packbits(held, bitorder="little"), offsets // 8


def possible_partners(groups: np.ndarray, sizes: np.ndarray, data: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Which rows may link with a row of another group, by their sets' sizes and bitmaps.

    Every bit that only one of two bitmaps has stands for a hash that only this set has. That
    bounds what the two share, so no pair that links is ruled out. Of two lengths the longer
    bitmap is folded to the shorter.
    """
    found = np.zeros(len(sizes), bool)
    lengths = np.diff(offsets) // 8
    order, maps = np.zeros(0, np.int64), np.zeros((0, 0), np.uint64)
    for length in np.unique(lengths)[::-1].tolist():
        rows = np.flatnonzero(lengths == length)
        own = data[spans(offsets[rows], np.full(len(rows), 8 * length))].view(np.uint64).reshape(-1, length)
        folded = np.bitwise_or.reduce(maps.reshape(len(order), -1, length), axis=1) if len(order) else own[:0]
        first = len(order)
        order, maps = np.concatenate([order, rows]), np.concatenate([folded, own])
        ones = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        for i in range(max(first, 1), len(order)):
            row, others = order[i], order[:i]
            both = np.bitwise_count(maps[:i] & maps[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[row] - ones[i], sizes[others] - ones[:i]) + both
            may = (groups[others] != groups[row]) & (100 * most >= percent * (sizes[row] + sizes[others] - most))
            found[others[may]] = True
            found[row] |= may.any()
    return found


def _stored_sets(df: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                sets = shingle_sets(*text_bytes(part.column(1)), words)
                flat, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
                data = binary_array(flat.view(np.uint8), 8 * offsets_of(sizes))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), binary_array(*set_bitmaps(flat, sizes)), data], ["key", "size", "bitmap", "shingles"]
                )

    return materialize(df.mapInArrow(run, "key long, size long, bitmap binary, shingles binary"))


def joining_links(groups: np.ndarray, flat: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Row pairs that join different groups; sets i and j link if 100 * shared >= percent * union.

    Every pair of rows whose groups are still different when its turn comes is compared.
    """
    found: list[tuple[int, int]] = []
    group = np.unique(groups, return_inverse=True)[1]
    left, sizes = int(group.max()), np.diff(offsets)
    codes = np.unique(flat, return_inverse=True)[1]
    mark = np.zeros(len(codes) + 1, bool)
    for i in range(len(group) - 1):
        if not left:
            break
        others = group[i + 1 :] != group[i]
        if not others.any():
            continue
        own, at = codes[offsets[i] : offsets[i + 1]], offsets[i + 1]
        mark[own] = True
        shared = np.add.reduceat(mark[codes[at:]], offsets[i + 1 : -1] - at, dtype=np.int64)
        mark[own] = False
        similar = 100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared)
        for j in (i + 1 + np.flatnonzero(similar & others)).tolist():
            if group[j] != group[i]:
                found.append((i, j))
                group[group == group[j]] = group[i]
                left -= 1
    return found


def _possible(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (block, key, component) rows that may link with one of another component in their block.

    A block is named anew by the rows that are left, so those that several trees find are one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            data, at = text_bytes_of(rows["bitmap"])
            found = possible_partners(rows["component"].to_numpy(), rows["size"].to_numpy(), data, at, percent)
            if found.any():
                left = rows.select(["key", "component"]).filter(pa.array(found)).combine_chunks()
                block = mix64(mix64(left["key"].to_numpy().view(np.uint64)).sum(keepdims=True)).view(np.int64)
                yield from left.add_column(0, "block", pa.array(np.repeat(block, len(left)))).to_batches()

    dealt = blocks.join(sets, "key").select("block", "key", "component", "size", "bitmap")
    found = dealt.repartition("block").sortWithinPartitions("block").mapInArrow(run, "block long, key long, component long")
    return found.dropDuplicates(["block", "key"])


def _links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found within each block of (block, key, component) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            if len(rows) < 2:
                continue
            keys = rows["key"].to_numpy()
            data, at = text_bytes_of(rows["shingles"])
            links = joining_links(rows["component"].to_numpy(), data.view(np.uint64), at // 8, percent)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])

    possible = sized(_possible(blocks, sets, percent)).side()
    dealt = sets.join(possible, "key").select("block", "key", "component", "shingles")
    return materialize(dealt.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long"))


def text_bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column."""
    values = [v.as_buffer() for v in column]
    return np.frombuffer(b"".join(values), np.uint8), offsets_of(np.array([v.size for v in values]))


def _parts(rows: str, shingles: str):
    return F.ceil(F.greatest(F.col(rows) / BLOCK_ROWS, F.col(shingles) / BLOCK_SHINGLES))


def _unsettled(rows: DataFrame) -> DataFrame:
    """Rows of regions that hold several groups, with the number of blocks that each region needs."""
    regions = rows.groupBy("tree", "region").agg(
        F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    several = materialize(regions.where("low < high").select("tree", "region", _parts("rows", "shingles").alias("parts")))
    return rows.join(several, ["tree", "region"])


def _grouped(rows: DataFrame, links: DataFrame | None) -> DataFrame:
    """``rows`` with the component that the links so far give each key."""
    if links is None:
        return rows.withColumn("component", F.col("key"))
    found = connected_components(links).withColumnRenamed("node", "key")
    return rows.join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))


def _turn(parts: str):
    return F.pmod(F.xxhash64("key", "tree"), F.col(parts))


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal unsettled regions into blocks, which merges the many near copies of one text."""
    return _unsettled(rows).withColumn("block", F.xxhash64("tree", "region", _turn("parts")))


def _outsiders(rows: DataFrame) -> DataFrame:
    """Unsettled rows with their region's largest group, ``main``, and the blocks that all others fill."""
    found = materialize(_unsettled(rows))
    groups = found.groupBy("tree", "region", "component").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    main = groups.groupBy("tree", "region").agg(
        F.max(F.struct("rows", "shingles", "component")).alias("main"), F.sum("rows").alias("rows"), F.sum("shingles").alias("shingles")
    )
    rest = main.select(
        "tree", "region", F.col("main.component").alias("main"),
        (F.col("rows") - F.col("main.rows")).alias("rows"), (F.col("shingles") - F.col("main.shingles")).alias("shingles"),
    )
    return materialize(found.join(rest.select("tree", "region", "main", _parts("rows", "shingles").alias("rest_parts")), ["tree", "region"]))


def _paired(found: DataFrame) -> DataFrame:
    """Blocks in which all rows of a region meet those outside its main group.

    Both are dealt into parts, and every part of the one meets every part of the other. Where
    the outsiders fill one part, the copies of rows are at most as many as the rows.
    """

    def each(parts: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    dealt = found.withColumn("own", _turn("parts"))
    all_rows = dealt.withColumn("i", F.col("own")).withColumn("j", each("rest_parts"))
    others = dealt.where("component <> main").withColumn("j", _turn("rest_parts")).withColumn("i", each("parts")).where("i <> own")
    return all_rows.unionByName(others).select("key", "component", F.xxhash64("tree", "region", "i", "j").alias("block"))


def _deepened(rows: DataFrame, signatures: DataFrame) -> DataFrame:
    """Blocks of all unsettled regions, each at the depth where its outsiders fit a block."""
    blocks = None
    for level in range(LEVELS + 1):
        found = _outsiders(rows)
        large = found.where("rest_parts > 1")
        last = level == LEVELS or large.isEmpty()
        ready = _paired(found if last else found.where("rest_parts = 1"))
        blocks = ready if blocks is None else blocks.unionByName(ready)
        if last:
            return blocks
        first = 2 * F.col("tree") + 2 + ORDERS * level
        deeper = [F.xxhash64("region", F.lit(order), F.col("steps")[F.pmod(first + order, F.lit(STEPS))]) for order in range(ORDERS)]
        rows = large.join(signatures, "key").select("key", "n_shingles", "component", "tree", F.explode(F.array(*deeper)).alias("region"))


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest key that links reach) and ``kept``.

    Two documents link if their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more. ``key`` is an integer that names one row. A document without
    words, null texts among them, links with nothing and is kept. ``kept`` marks one document
    of each component, that of the smallest key, with all rows that repeat this key. A document
    without a key links only with its exact copies, and is kept if none of them has a key.
    """
    texts = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    # Numbered as they are written, so that one row stands for equal sets without moving the others' signatures.
    signed = materialize(_signed(texts, words).withColumn("row", F.monotonically_increasing_id()))
    same = signed.where("n_shingles > 0").groupBy("mark_a", "mark_b")
    least = F.min(F.when(F.col("key").isNotNull(), F.struct("key", "row")))
    one = materialize(same.agg(least.alias("least")).select("mark_a", "mark_b", F.col("least.key").alias("first"), "least.row"))
    chosen = sized(one.where("row is not null").select("row")).side()
    nodes = materialize(signed.join(chosen, "row", "left_semi").select("key", "n_shingles", "steps"))
    regions = F.array(*[F.xxhash64(F.col("steps")[2 * tree], F.col("steps")[2 * tree + 1]) for tree in range(TREES)])
    spread = nodes.select("key", "n_shingles", F.posexplode(regions).alias("tree", "region"))
    shared = sized(spread.groupBy("tree", "region").count().where("count > 1").drop("count"))
    rows = materialize(spread.join(shared.side(), ["tree", "region"]))
    sets = _stored_sets(texts.join(sized(rows.select("key").distinct()).side(), "key"), words)
    links = None
    for low, high in PASSES:
        found = _links(_blocks(_grouped(rows.where(F.col("tree").between(low, high - 1)), links)), sets, percent)
        links = found if links is None else links.unionAll(found)
    links = links.unionAll(_links(_deepened(_grouped(rows, links), nodes.select("key", "steps")), sets, percent))
    found = connected_components(links).select(F.col("node").alias("first"), "component")
    first = materialize(one.join(found, "first", "left").select("mark_a", "mark_b", F.coalesce("component", "first").alias("component_id")))
    placed = signed.select("key", "n_shingles", "mark_a", "mark_b").join(first, ["mark_a", "mark_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    kept = F.coalesce(component == F.col("key"), component.isNull())
    return placed.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), kept.alias("kept"))
