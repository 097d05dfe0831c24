"""Near-duplicate vectors by tiles of quantised products with exact error bounds.

Vectors are scaled to length 1 and rounded to 8-bit codes; how far each vector is from its
codes is measured. Products of code tiles then bound every cosine from both sides. Only these
codes travel to every pair of tiles. Vectors with a partner that the bounds leave open are
fetched whole for that pair of tiles, and their open cosines computed in double precision.

Every pair of tiles is one row of a join, so the work is spread evenly and no task holds more
than two tiles. Equal vectors are one row with a count. A pair of tiles returns its vectors'
counts of links and a few links that connect them, never all pairs.

The products grow with the square of the number of different vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import binary_array, runs
from shiftlake.operators.components import connected_components
from shiftlake.operators.joins import materialize

TILE_ROWS, STRIP_ROWS = 4096, 256


class Tile(NamedTuple):
    """Vectors by their 8-bit codes: id, number of copies, scale of the codes and rounding error of each."""

    ids: np.ndarray
    copies: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    codes: np.ndarray


TILE_TYPES = Tile(np.int64, np.int64, np.float64, np.float64, np.int8)
PACKED = ", ".join(f"{name} binary" for name in Tile._fields)
FOUND = ["id", "links", "root", "pair", "side", "scale", "error", "codes"]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # lengths neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scales of unit vectors, the length of what rounding leaves out, and their 8-bit codes."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None])
    return scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1), codes.astype(np.int8)


def near_pairs(a: Tile, b: Tile, same: bool, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index pairs (i, j) whose cosine may reach ``threshold``, and whether it surely does.

    ``same``: the tiles are one, and i < j. What is found for a pair depends on its two vectors
    alone: sums of products of codes are whole numbers, which the chosen type holds exactly.
    """
    exact = np.float32 if 127 * 127 * a.codes.shape[1] < 2**24 else np.float64
    codes_b = b.codes.astype(exact).T
    for low in range(0, len(a.ids), STRIP_ROWS):
        strip = slice(low, low + STRIP_ROWS)
        products = a.codes[strip].astype(exact) @ codes_b
        # |x.y - x'.y'| <= |x - x'| |y| + |y - y'| |x'|, where |y| = 1 and |x'| <= 1 + |x - x'|.
        widest = a.errors[strip].max() + b.errors.max() + a.errors[strip].max() * b.errors.max() + 1e-5
        i, j = np.nonzero(products * b.scales.astype(exact) >= ((threshold - widest) / a.scales[strip, None]).astype(exact))
        i += low
        if same:
            i, j = i[j > i], j[j > i]
        value = products[i - low, j] * (a.scales[i] * b.scales[j])
        bound = (a.errors[i] + b.errors[j]) + a.errors[i] * b.errors[j] + 1e-9
        near = value >= threshold - bound
        yield i[near], j[near], (value >= threshold + bound)[near]


def tile_links(a: Tile, b: Tile, same: bool, threshold: float, vectors=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector of both tiles (one, if ``same``): its links, a vector that they lead to, and if pairs stay open.

    Without ``vectors`` the links are those that the codes prove. With the unit vectors of both
    tiles they are the others: pairs that the codes leave open.
    """
    shift = 0 if same else len(a.ids)
    links, group = np.zeros(shift + len(b.ids), np.int64), np.arange(shift + len(b.ids))
    unsure = np.zeros(len(links), bool)
    for i, j, sure in near_pairs(a, b, same, threshold):
        if vectors is None:
            unsure[i[~sure]] = unsure[shift + j[~sure]] = True
            i, j = i[sure], j[sure]
        else:
            i, j = i[~sure], j[~sure]
            parts = np.array_split(np.arange(len(i)), len(i) // 50_000 + 1)
            linked = np.concatenate([np.einsum("nd,nd->n", vectors[0][i[p]], vectors[1][j[p]]) >= threshold for p in parts])
            i, j = i[linked], j[linked]
        np.add.at(links, i, b.copies[j])
        np.add.at(links, shift + j, a.copies[i])
        ends = np.flatnonzero(np.diff(i, prepend=-1))
        for one, others in zip(i[ends], np.split(shift + j, ends[1:])):
            joined = np.unique(group[np.append(others, one)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return links, group, unsure


def _tiles(nodes: DataFrame, tiles: int) -> DataFrame:
    """Rows of (size, tile) and a packed ``Tile`` from (id, copies, vector) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            size, tile = rows["size"][0].as_py(), rows["tile"][0].as_py()
            packed = Tile(rows["id"].to_numpy(), rows["copies"].to_numpy(), *quantise(unit(_matrix(rows["vector"], size))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([size]), pa.array([tile]), *(pa.array([part.tobytes()], pa.binary()) for part in packed)], ["size", "tile", *Tile._fields]
            )

    dealt = nodes.select(F.size("vector").cast("long").alias("size"), F.pmod(F.xxhash64("id"), F.lit(tiles)).alias("tile"), "id", "copies", "vector")
    dealt = dealt.select(F.xxhash64("size", "tile").alias("group"), "*")
    grouped = dealt.repartition("group").sortWithinPartitions("group")
    return materialize(grouped.mapInArrow(run, f"size long, tile long, {PACKED}"))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _compare(tiles: DataFrame, count: int, threshold: float) -> DataFrame:
    """Links that the codes prove, and the vectors that each pair of tiles leaves open.

    ``links`` counts a vector's partners in a pair of tiles and ``root`` joins them. Rows of open
    vectors have a ``pair`` instead, their ``side`` of it (2: both are one tile), and their codes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["i"] == row["j"]
                a, b = (Tile(*(np.frombuffer(row[side + name], kind) for name, kind in zip(Tile._fields, TILE_TYPES))) for side in "ab")
                a, b = (tile._replace(codes=tile.codes.reshape(-1, row["size"])) for tile in (a, b))
                links, group, unsure = tile_links(a, b, same, threshold)
                both = b if same else Tile(*map(np.concatenate, zip(a, b)))
                held, left = np.flatnonzero(links), np.flatnonzero(unsure)
                yield _found(both.ids[held], links[held], both.ids[group[held]])
                side = np.full(len(left), 2) if same else (left >= len(a.ids)).astype(np.int64)
                codes = binary_array(both.codes[left].view(np.uint8).ravel(), row["size"] * np.arange(len(left) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both.ids[left]), *[pa.nulls(len(left), pa.int64())] * 2, pa.array(np.full(len(left), row["pair"])), pa.array(side),
                     pa.array(both.scales[left]), pa.array(both.errors[left]), codes],
                    FOUND,
                )

    def side(name: str, own: str, other: str, low, high) -> DataFrame:
        named = [F.col(c).alias(f"{name}{c}") for c in Tile._fields]
        return tiles.select("size", F.col("tile").alias(own), F.explode(F.sequence(low, high)).alias(other), *named)

    left = side("a", "i", "j", F.col("tile"), F.lit(count - 1).cast("long"))
    right = side("b", "j", "i", F.lit(0).cast("long"), F.col("tile"))
    pairs = left.join(right, ["size", "i", "j"]).withColumn("pair", F.xxhash64("size", "i", "j"))
    return materialize(pairs.mapInArrow(run, "id long, links long, root long, pair long, side long, scale double, error double, codes binary"))


def _found(ids: np.ndarray, links: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    empty = [pa.nulls(len(ids), kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots), *empty], FOUND)


def _decide(left: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Links among the open vectors of each pair of tiles, by their cosines in double precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            codes = np.frombuffer(b"".join(v.as_buffer() for v in rows["codes"]), np.int8).reshape(len(rows), -1)
            every = Tile(*(rows[name].to_numpy() for name in ("id", "copies", "scale", "error")), codes)
            vectors, side = unit(_matrix(rows["vector"], codes.shape[1])), rows["side"].to_numpy()
            same = side[0] == 2
            a, b = (slice(None), slice(None)) if same else (side == 0, side == 1)
            one, other = (Tile(*(part[rows_of] for part in every)) for rows_of in (a, b))
            links, group, _ = tile_links(one, other, same, threshold, (vectors[a], vectors[b]))
            ids = one.ids if same else np.concatenate([one.ids, other.ids])
            held = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[held]), pa.array(links[held]), pa.array(ids[group[held]])], FOUND[:3])

    whole = left.join(nodes, "id").select("pair", "side", "id", "copies", "scale", "error", "codes", "vector")
    return materialize(whole.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, "id long, links long, root long"))


def near_vectors(df: DataFrame, threshold: float = 0.9, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (the smallest key that links reach) and ``kept``.

    Two vectors link if their cosine is ``threshold`` or more. Null, empty and zero vectors and
    those with a null or non-finite component link with nothing, nor do vectors of different sizes.
    Repeated rows are vectors of their own, which link. A vector without a key links with its
    exact copies and what they link with; if none of them has a key, with them alone.
    """
    values = df.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    marks = [F.when(usable, F.xxhash64(F.lit(seed), "vector")).alias(f"mark_{seed}") for seed in (0, 1)]
    rows = materialize(values.select("key", F.when(usable, F.col("vector")).alias("vector"), *marks))
    same = rows.where("mark_0 is not null").groupBy("mark_0", "mark_1")
    classes = materialize(same.agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    nodes = classes.where("first is not null").select(F.col("mark_0").alias("id"), "copies", "vector")
    count = max(1, -(-classes.count() // TILE_ROWS))
    compared = _compare(_tiles(nodes, count), count, threshold)
    found = compared.where("pair is null").select("id", "links", "root").unionAll(_decide(compared.where("pair is not null"), nodes, threshold))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "mark_0")
    smallest = groups.join(classes.select("mark_0", "first"), "mark_0").groupBy("component").agg(F.min("first").alias("smallest"))
    links = found.groupBy(F.col("id").alias("mark_0")).agg(F.sum("links").alias("links"))
    settled = classes.join(links, "mark_0", "left").join(groups.join(smallest, "component"), "mark_0", "left")
    settled = materialize(
        settled.select("mark_0", "mark_1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("smallest", "first").alias("component"))
    )
    component = F.coalesce("component", "key")
    kept = F.coalesce(component == F.col("key"), component.isNull())
    return rows.select("key", "mark_0", "mark_1").join(settled, ["mark_0", "mark_1"], "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), kept.alias("kept")
    )
