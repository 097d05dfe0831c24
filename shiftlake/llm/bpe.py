"""Byte-level BPE encoding and decoding.

Each batch is split into pieces by code-point classes, its distinct pieces go into padded
matrices by length, and every row of a matrix merges its leftmost pair of the lowest rank,
round after round, until no row has a pair to merge. Pair ranks are in a hash table that is
looked up for whole columns at a time. Rows that are done leave the matrix, and the matrix
narrows with its longest row. Very long pieces are merged one by one, with a heap of their pairs.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shiftlake.llm.arrays import binary_array, hash_spans, int_lists, offsets_of, spans, text_slices

LETTER, NUMBER, OTHER, SPACE = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NO_PAIR = np.iinfo(np.int32).max
HASH = np.uint64(0x9E3779B97F4A7C15)
# Cells of one matrix of pieces.
CELLS = 1 << 19
# Bytes from which on a piece is merged on its own: its matrix row would take as many rounds as merges.
LONG_PIECE = 512


def _kinds() -> np.ndarray:
    """The class of every code point, as the split pattern sees it."""
    kind = np.full(0x110000, OTHER, np.uint8)
    by_group = {"L": LETTER, "N": NUMBER}
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in by_group:
            kind[code] = by_group[group]
    kind[WHITE_SPACE] = SPACE
    return kind


def _model(tokens: list[bytes], pairs: list[tuple[int, int, int, int]]) -> dict[str, np.ndarray]:
    """Arrays of a vocabulary: ``pairs`` holds (left id, right id, rank, merged id)."""
    left, right, rank, merged = (np.array(x, np.int64) for x in zip(*pairs))
    keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
    bits = int(np.ceil(np.log2(4 * len(keys))))
    slots = np.full(1 << bits, -1, np.int32)
    at, rest = (keys * HASH) >> np.uint64(64 - bits), np.arange(len(keys))
    while len(rest):
        free = slots[at[rest]] < 0
        slots[at[rest[free]]] = rest[free]
        rest = rest[slots[at[rest]] != rest]
        at[rest] = (at[rest] + np.uint64(1)) & np.uint64(len(slots) - 1)
    ids = {t: i for i, t in enumerate(tokens)}
    data = np.frombuffer(b"".join(tokens), np.uint8)
    return {
        "slots": slots, "keys": np.append(keys, np.uint64(2**64 - 1)), "rank": np.append(rank, NO_PAIR).astype(np.int32),
        "merged": np.append(merged, 0).astype(np.int32), "bytes": np.array([ids[bytes([b])] for b in range(256)], np.int32),
        "token_data": data, "token_at": offsets_of(np.array([len(t) for t in tokens])), "kinds": _kinds(),
    }


def rank_file_model(path: str) -> dict[str, np.ndarray]:
    """Read a rank file: a line for each token, its bytes in base64 and its rank.

    Two neighbours merge if their joined bytes are a token, whose rank is then the pair's.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    pairs = []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append((left, right, rank, rank))
    return _model(tokens, pairs)


def merges_file_model(path: str) -> dict[str, np.ndarray]:
    """Read a tokenizer's JSON file, whose merges name their pairs in order of rank."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable stand-ins for the 256 bytes: printable Latin-1 characters stand for themselves,
    # the others for code points from 256 on, in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    stand_in = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    vocabulary = model["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, code in vocabulary.items():
        tokens[code] = bytes(stand_in[c] for c in token) if all(c in stand_in for c in token) else token.encode()
    pairs = []
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        pairs.append((vocabulary[left], vocabulary[right], rank, vocabulary[left + right]))
    return _model(tokens, pairs)


def piece_starts(codes: np.ndarray, first: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Which code points begin a piece; ``first`` marks the first one of each text.

    A piece is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters, of numbers or of
    other visible characters with one space before it, or white space.
    """
    n = len(codes)
    kind = kinds[codes]
    start = np.ones(n, bool)
    start[1:] = (kind[1:] != kind[:-1]) | first[1:]
    inner = ~first[1:]  # the next code point belongs to the same text
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & inner)
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    quote = np.flatnonzero((codes[:-1] == 0x27) & start[:-1] & (kind[1:] == LETTER) & inner)
    if len(quote):
        padded = np.append(codes, [0, 0])
        a, b = padded[quote + 1], padded[quote + 2]
        same = np.append(inner, [False, False])[quote + 1]
        two = same & np.isin(a * 0x110000 + b, [ord(x) * 0x110000 + ord(y) for x, y in ("re", "ve", "ll")])
        size = np.where(np.isin(a, [ord(c) for c in "stmd"]), 1, np.where(two, 2, 0))
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        after = quote + 1 + size
        after = after[after < n]
        start[after[(kind[after] == LETTER)]] = True
    return start


def _find(model: dict, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Index of each pair in the table; -1, which names the sentinel, if it has none."""
    slots, keys = model["slots"], model["keys"]
    key = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
    at = (key * HASH) >> np.uint64(64 - (len(slots).bit_length() - 1))
    found = slots[at]
    wrong = np.nonzero((keys[found] != key) & (found >= 0))
    while len(wrong[0]):
        at[wrong] = (at[wrong] + np.uint64(1)) & np.uint64(len(slots) - 1)
        found[wrong] = slots[at[wrong]]
        again = (keys[found[wrong]] != key[wrong]) & (found[wrong] >= 0)
        wrong = tuple(x[again] for x in wrong)
    return found


def _merge_rows(model: dict, ids: np.ndarray, pad: int) -> np.ndarray:
    """Merge every row of byte ids as far as it goes; ``pad`` fills the rows' ends."""
    done = np.full_like(ids, pad)
    live, rank = np.arange(len(ids)), model["rank"][_find(model, ids[:, :-1], ids[:, 1:])]
    while True:
        at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(ids), int)
        go = rank[np.arange(len(ids)), at] < NO_PAIR if rank.shape[1] else np.zeros(len(ids), bool)
        if not go.all():
            done[live[~go], : ids.shape[1]] = ids[~go]
            live, ids, rank, at = live[go], ids[go], rank[go], at[go]
            if not len(live):
                return done
            width = max(2, int((ids != pad).sum(axis=1).max()))
            ids, rank = ids[:, :width], rank[:, : width - 1]
        row = np.arange(len(ids))
        merged = model["merged"][_find(model, ids[row, at], ids[row, at + 1])]
        later = np.arange(ids.shape[1] - 1) > at[:, None]
        ids = np.column_stack([np.where(later, ids[:, 1:], ids[:, :-1]), np.full(len(ids), pad, ids.dtype)])
        ids[row, at] = merged
        rank = np.column_stack([np.where(later[:, :-1], rank[:, 1:], rank[:, :-1]), np.full(len(ids), NO_PAIR, rank.dtype)])
        rank[row, at] = model["rank"][_find(model, merged, ids[row, at + 1])]
        before = np.flatnonzero(at)
        rank[before, at[before] - 1] = model["rank"][_find(model, ids[before, at[before] - 1], merged[before])]


def _merge_long(model: dict, ids: np.ndarray) -> np.ndarray:
    """Merge one long row of byte ids as far as it goes, in time that hardly grows faster than the row.

    All pairs of the lowest rank are merged at once, from left to right. Tokens are linked to their
    neighbours, and a heap holds rank and place of every pair; places that changed since are skipped.
    """
    ids, count = ids.copy(), len(ids)
    after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
    rank = np.append(model["rank"][_find(model, ids[:-1], ids[1:])], NO_PAIR).astype(np.int64)
    alive = np.ones(count, bool)
    places = np.flatnonzero(rank < NO_PAIR)
    heap = ((rank[places] << 32) | places).tolist()
    heapq.heapify(heap)
    while heap:
        lowest, left, taken = heap[0] >> 32, [], -1
        while heap and heap[0] >> 32 == lowest:
            place = heapq.heappop(heap) & 0xFFFFFFFF
            if rank[place] == lowest and place != taken:
                left.append(place)
                taken = after[place]
                rank[place] = NO_PAIR
        if not left:
            continue
        left = np.array(left)
        right = after[left]
        ids[left] = model["merged"][_find(model, ids[left], ids[right])]
        alive[right], rank[right] = False, NO_PAIR
        after[left] = after[right]
        inner = left[after[left] < count]
        before[after[inner]] = inner
        changed = np.unique(np.concatenate([left, before[left]]))
        changed = changed[changed >= 0]
        rank[changed] = NO_PAIR
        changed = changed[after[changed] < count]
        rank[changed] = model["rank"][_find(model, ids[changed], ids[after[changed]])]
        changed = changed[rank[changed] < NO_PAIR]
        for entry in ((rank[changed] << 32) | changed).tolist():
            heapq.heappush(heap, entry)
    return ids[alive]


def _encode_pieces(model: dict, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every piece, one piece after the other, and their number for each piece."""
    pad = len(model["token_at"])
    order, counts, held = np.argsort(sizes, kind="stable"), np.zeros(len(sizes), np.int64), []
    low, short = 0, int(np.searchsorted(sizes[order], LONG_PIECE, "right"))
    while low < short:
        width = max(2, 1 << int(sizes[order[low]] - 1).bit_length())
        high = min(int(np.searchsorted(sizes[order[:short]], width, "right")), low + max(1, CELLS // width))
        rows = order[low:high]
        width = max(2, int(sizes[rows[-1]]))
        column = np.arange(width)
        inside = column < sizes[rows][:, None]
        ids = np.where(inside, model["bytes"][data[np.minimum(starts[rows][:, None] + column, len(data) - 1)]], pad)
        ids = _merge_rows(model, ids.astype(np.int32), pad)
        kept = ids != pad
        counts[rows] = kept.sum(axis=1)
        held.append(ids[kept])
        low = high
    for row in order[short:].tolist():
        held.append(_merge_long(model, model["bytes"][data[starts[row] : starts[row] + sizes[row]]]))
        counts[row] = len(held[-1])
    at = np.zeros(len(order), np.int64)
    at[order] = offsets_of(counts[order])[:-1]
    flat = np.concatenate(held) if held else np.zeros(0, np.int32)
    return flat[spans(at, counts)], counts


def encode_texts(model: dict, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and each text's offset among them."""
    joined = "".join(texts)
    if not joined:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    data = np.frombuffer(joined.encode(), np.uint8)
    begins = offsets_of(np.array([len(t) for t in texts]))
    first = np.zeros(len(codes) + 1, bool)
    first[begins] = True
    piece = np.flatnonzero(piece_starts(codes.astype(np.int64), first[:-1], model["kinds"]))
    width = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
    at = offsets_of(width)[np.append(piece, len(codes))]
    starts, sizes = at[:-1], np.diff(at)
    _, one, which = np.unique(hash_spans(data, starts, sizes), return_index=True, return_inverse=True)
    ids, counts = _encode_pieces(model, data, starts[one], sizes[one])
    ids = ids[spans(offsets_of(counts)[:-1][which], counts[which])]
    ends = offsets_of(counts[which])
    return ids, ends[np.searchsorted(piece, begins)]


def decode_ids(model: dict, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all id lists, one after the other, and each list's offset among them."""
    sizes = np.diff(model["token_at"])[ids]
    return model["token_data"][spans(model["token_at"][:-1][ids], sizes)], offsets_of(sizes)[offsets]


def encode(df: DataFrame, model: dict, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row's whole text; a null text has no ids."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                ids, at = encode_texts(shared.value, [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), int_lists(ids, at)], ["key", "ids"])

    chosen = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"key {chosen.schema['key'].dataType.simpleString()}, ids array<int>").withColumnRenamed("key", key)


def decode(df: DataFrame, model: dict, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that its ``ids`` stand for; a null list has no bytes."""
    shared = df.sparkSession.sparkContext.broadcast({k: model[k] for k in ("token_data", "token_at")})
    place = df.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                lists = part.column(place)
                sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                data, at = decode_ids(shared.value, lists.flatten().to_numpy(zero_copy_only=False), offsets_of(sizes))
                yield pa.RecordBatch.from_arrays([*part.columns, binary_array(data, at)], [*part.schema.names, decoded])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(decoded, BinaryType())]))


def token_digests(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and hashes of its ids and of the bytes they decode to.

    A null or empty text has no tokens; both hashes are then those of nothing.
    """
    model = rank_file_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode(encode(df, model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
