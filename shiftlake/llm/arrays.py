"""Ragged numpy arrays and Arrow batches: the helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once inside a task; it bounds a worker's memory whatever the batch holds.
SLICE_BYTES = 2_000_000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """0 and the running sums of ``lengths``."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each (a longer row stands alone)."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    low, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > low and held + size > limit:
            yield low, row
            low, held = row, 0
        held += size
    if low < len(sizes):
        yield low, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and each row's offset; a null counts as empty."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    at = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary values from their bytes and offsets."""
    at = np.ascontiguousarray(offsets, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])


def int_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow lists of 32-bit integers from their values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with the same value in the first column, an integer."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            if held and keys[low] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = keys[low]
    if held:
        yield pa.Table.from_batches(held)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span of ``data``.

    Prefix sums of ``code(byte) * BASE ** position`` give a span's polynomial in constant
    time; dividing by ``BASE ** start`` (a product with the inverse, modulo 2 ** 64) makes it
    independent of the position. Different spans share a hash with a chance of about 2 ** -60.
    """
    base, inverse = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
    n = len(data)
    codes = mix64(np.arange(1, 257, dtype=np.uint64))
    power = np.ones(n + 1, np.uint64)
    power[1:] = base
    np.multiply.accumulate(power, out=power)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * power[:n], out=sums[1:])
    back = np.ones(n + 1, np.uint64)
    back[1:] = inverse
    np.multiply.accumulate(back, out=back)
    return mix64((sums[starts + lengths] - sums[starts]) * back[starts] + lengths.astype(np.uint64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
