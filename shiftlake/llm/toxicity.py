"""Score texts for toxicity with a convolutional classifier over hashed words.

A word's vector is the sum of hashed embeddings of the word and of its first letters, so that
inflected forms share what was learnt of their stem. Filters over one, two and three words
keep their maximum over the whole text, and a logistic layer weighs these maxima. The network
is trained in numpy on a bounded sample of labelled rows, and half the words are hidden at
each step, so that it cannot rest on words that merely tell texts apart. A threshold for each
language, which is guessed from the text's function words, is set on all labelled rows that
were kept from training and shifted to a score of 0.5.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shiftlake.llm.arrays import hash_spans, offsets_of, text_bytes, text_slices
from shiftlake.operators.joins import materialize, sized

# Labelled rows of each class that are used to fit the network, at most.
SAMPLE_ROWS = 5_000
BUCKETS, DIMENSIONS, FILTERS, WIDTHS, STEM_BYTES = 1 << 18, 8, 8, (1, 2, 3), (4, 6, 8)
EPOCHS, BATCH_TEXTS, BATCH_WORDS, RATE = 12, 32, 40_000, 0.1
# Texts that a word must stand in to be learnt, whatever the sample's size. At each step this share
# of the words is hidden, and the vectors of the others shrink by this share.
LEAST_TEXTS, HIDDEN, DECAY = 3, 0.5, 0.01
# Rows that all languages together add to each language's own when its threshold is set.
SHARED_ROWS = 20
# Levels to which the network's outputs are rounded for counting, per unit near 0; they widen with the output.
LEVELS = 100
# Frequent function words, by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the and of to in is that it was for with are",
    "de": "der die und das den von zu mit ist im für ein",
    "fr": "le la les des et une du est pour que dans sur",
    "es": "el los las y del por con para una se su no",
}


def _word_table() -> np.ndarray:
    """Lower-case ASCII letters, digits and bytes beyond ASCII as they are; 0 between words."""
    table = np.zeros(256, np.uint8)
    for low, high in (("0", "9"), ("a", "z")):
        table[ord(low) : ord(high) + 1] = np.arange(ord(low), ord(high) + 1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[0x80:] = np.arange(0x80, 0x100)
    return table


def _language_words() -> dict[int, int]:
    words = [(w.encode(), i) for i, known in enumerate(FUNCTION_WORDS.values()) for w in known.split()]
    data = np.frombuffer(b"".join(w for w, _ in words), np.uint8)
    sizes = np.array([len(w) for w, _ in words])
    return dict(zip(hash_spans(data, offsets_of(sizes)[:-1], sizes).tolist(), [i for _, i in words]))


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of every word and its stems (a row), each text's offset among them, and its language.

    Bucket ``BUCKETS`` pads: as many as the widest filter reaches stand after each text.
    """
    table = _word_table()
    low = np.append(table[data], 0).astype(np.uint8)
    ends_text = np.zeros(len(low) + 1, bool)
    ends_text[offsets] = True
    inside = low > 0
    starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | ends_text[:-1]))
    ends = np.flatnonzero(inside & (np.append(~inside[1:], True) | ends_text[1:])) + 1
    sizes = ends - starts
    whole = hash_spans(low, starts, sizes)
    stems = [hash_spans(low, starts, np.minimum(sizes, n)) + np.uint64(n) for n in STEM_BYTES]
    at = np.searchsorted(starts, offsets)
    known = _language_words()
    codes = np.array(sorted(known), np.uint64)
    found = codes[np.minimum(np.searchsorted(codes, whole), len(codes) - 1)] == whole
    hits = np.zeros((len(offsets) - 1, len(FUNCTION_WORDS) + 1))
    hits[:, -1] = 0.5  # no function word: no known language
    text = np.searchsorted(at, np.flatnonzero(found), "right") - 1
    np.add.at(hits, (text, [known[c] for c in whole[found].tolist()]), 1)
    buckets = (np.stack([whole, *stems], axis=1) % np.uint64(BUCKETS)).astype(np.int32)
    gap = max(WIDTHS)
    return np.insert(buckets, np.repeat(at[1:], gap), BUCKETS, axis=0), at + gap * np.arange(len(at)), hits.argmax(axis=1)


def new_network(seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    net = {"words": random.normal(0, 0.01, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)}
    net["words"][BUCKETS] = 0
    for width in WIDTHS:
        net[f"filters{width}"] = random.normal(0, 0.5, (width, DIMENSIONS, FILTERS)).astype(np.float32)
    net["weights"] = random.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32)
    net["bias"] = np.zeros(1, np.float32)
    return net


def _maps(net: dict, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word vectors, and every filter's response at every word."""
    x = sum(net["words"][buckets[:, column]] for column in range(buckets.shape[1]))
    out = np.zeros((len(x), len(WIDTHS) * FILTERS), np.float32)
    for k, width in enumerate(WIDTHS):
        for j in range(width):
            out[: len(x) - j, k * FILTERS : (k + 1) * FILTERS] += x[j:] @ net[f"filters{width}"][j]
    return x, out


def logits(net: dict, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The network's output for every text."""
    if len(offsets) < 2:
        return np.zeros(0, np.float32)
    _, out = _maps(net, buckets)
    return np.maximum(np.maximum.reduceat(out, offsets[:-1], axis=0), 0) @ net["weights"] + net["bias"]


def _step(net: dict, past: dict, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
    """One step of adaptive gradient descent; only a filter's maximum passes its gradient on."""
    x, out = _maps(net, buckets)
    best = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(offsets, offsets[1:])])
    held = np.maximum(np.take_along_axis(out, best, axis=0), 0)
    error = weight * (1 / (1 + np.exp(-(held @ net["weights"] + net["bias"]))) - labels) / len(labels)
    slopes = {"weights": held.T @ error, "bias": np.array([error.sum()])}
    back = error[:, None] * net["weights"] * (held > 0)
    rows, moves = [], []
    for k, width in enumerate(WIDTHS):
        own, at = back[:, k * FILTERS : (k + 1) * FILTERS], best[:, k * FILTERS : (k + 1) * FILTERS]
        slope = np.zeros_like(net[f"filters{width}"])
        for j in range(width):
            place = np.minimum(at + j, len(x) - 1)
            slope[j] = np.einsum("tf,tfd->df", own, x[place])
            rows.append(buckets[place.ravel()])
            moves.append((own[:, :, None] * net[f"filters{width}"][j].T).reshape(-1, DIMENSIONS))
        slopes[f"filters{width}"] = slope
    for name, slope in slopes.items():
        past[name] += slope**2
        net[name] -= RATE * slope / np.sqrt(past[name])
    rows, moves = np.concatenate(rows), np.concatenate(moves)
    touched, which = np.unique(rows, return_inverse=True)
    slope = np.zeros((len(touched), DIMENSIONS), np.float32)
    for column in range(rows.shape[1]):
        np.add.at(slope, which.reshape(rows.shape)[:, column], moves)
    slope[touched == BUCKETS] = 0
    past["words"][touched] += slope**2
    net["words"][touched] -= RATE * 2 * slope / np.sqrt(past["words"][touched])


def train(texts: list[np.ndarray], languages: np.ndarray, labels: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network on the texts, each given by its buckets.

    Its thresholds are those of the same texts, until others are set on rows it has not seen.
    """
    random = np.random.default_rng(seed)
    net = new_network(seed)
    past = {name: np.full_like(value, 1e-8) for name, value in net.items()}
    seen = np.zeros(BUCKETS + 1, np.int32)
    for text in texts:
        seen[np.unique(text)] += 1
    net["words"][seen < LEAST_TEXTS] = 0
    past["words"][seen < LEAST_TEXTS] = np.inf
    share = max(1e-3, float(labels.mean())) if len(texts) else 0.5
    weight = np.where(labels == 1, 0.5 / share, 0.5 / max(1e-3, 1 - share)).astype(np.float32)
    order = np.arange(len(texts))
    for _ in range(max(EPOCHS, min(40, 12_000 // max(1, len(texts))))):
        order = random.permutation(order)
        for rows in _batches(order, texts):
            at = offsets_of(np.array([len(texts[r]) for r in rows]))
            words = np.concatenate([texts[r] for r in rows])
            words = np.where(random.random((len(words), 1)) < HIDDEN, np.int32(BUCKETS), words)
            net["words"][np.unique(words)] *= 1 - DECAY
            _step(net, past, words, at, labels[rows], weight[rows])
    scores = np.concatenate([logits(net, t, np.array([0, len(t)])) for t in texts]) if texts else np.zeros(0)
    net["thresholds"] = thresholds(languages, labels, scores, np.ones(len(texts)))
    return net


def _batches(order: np.ndarray, texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Rows of ``order`` by the batch; long texts share a batch with few others, to bound its memory."""
    low, words = 0, 0
    for place, row in enumerate(order.tolist()):
        if place > low and (place - low == BATCH_TEXTS or words + len(texts[row]) > BATCH_WORDS):
            yield order[low:place]
            low, words = place, 0
        words += len(texts[row])
    if low < len(order):
        yield order[low:]


def thresholds(languages: np.ndarray, labels: np.ndarray, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each language's threshold, from ``counts`` of rows with a language, label and score.

    The fewer rows a language has, the more those of all languages decide.
    """
    shared = SHARED_ROWS * counts / max(1.0, counts.sum())
    own = [_threshold(scores, labels, shared + counts * (languages == k)) for k in range(len(FUNCTION_WORDS) + 1)]
    return np.array(own, np.float32)


def _threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The middle of the widest gap among those where the fewest rows are on the wrong side."""
    levels, at = np.unique(scores, return_inverse=True)
    toxic, clean = (np.bincount(at, counts * (labels == v), len(levels)) for v in (1, 0))
    if len(levels) < 2 or not toxic.any() or not clean.any():
        return 0.0
    wrong = np.cumsum(toxic)[:-1] + np.cumsum(clean[::-1])[::-1][1:]
    gaps = np.where(wrong <= wrong.min() + 1e-6, np.diff(levels), -1)
    best = int(gaps.argmax())
    return float(levels[best] + levels[best + 1]) / 2


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", sample: int = SAMPLE_ROWS, key: str = "doc_id") -> dict:
    """Train on at most ``sample`` rows of each label; all other labelled rows set the thresholds.

    A hash of the keys chooses the rows, and keeps a fifth of them from training however few
    there are. Executors send the words' buckets, not the texts. Rows without a label are left out.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("key is not null")
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    known = materialize(known.join(texts.select("key"), "key", "left_semi").distinct())
    # The sample is chosen without its texts; its size bounds what is broadcast.
    learnt = known.where(F.pmod(F.xxhash64(F.lit("threshold"), "key"), F.lit(5)) > 0)
    chosen = [learnt.where(F.col("label") == v).orderBy(F.xxhash64("key"), "key").limit(sample) for v in (0, 1)]
    chosen = sized(chosen[0].unionAll(chosen[1])).side()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(0)):
                part = batch.slice(low, high - low)
                buckets, at, languages = word_buckets(*text_bytes(part.column(0)))
                words = [buckets[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(languages), part.column(1)], ["words", "language", "label"])

    found = texts.join(chosen, "key").select("text", "label").mapInArrow(run, "words binary, language long, label int")
    words, languages, fitted = _sample_rows(materialize(found.withColumn("place", F.monotonically_increasing_id())))
    net = train(words, languages, fitted.astype(np.float32))
    del words
    _release_memory()
    rest = _score_counts(texts, known.join(chosen, "key", "left_anti"), net)
    counts = rest["count"].to_numpy().astype(float)
    unseen = rest["label"].to_numpy()
    if len(np.unique(unseen)) == 2:
        # Training took more of one label than of the other: each counts as all its rows do.
        for v in (0, 1):
            counts[unseen == v] *= 1 + (fitted == v).sum() / counts[unseen == v].sum()
        net["thresholds"] = thresholds(rest["language"].to_numpy(), unseen, np.sinh(rest["level"].to_numpy() / LEVELS), counts)
    return net


def _sample_rows(found: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The buckets, languages and labels of the sample, in order, read one partition at a time."""
    rows = sorted((r.place, r.language, r.label, np.frombuffer(r.words, np.int32).reshape(-1, 1 + len(STEM_BYTES))) for r in found.toLocalIterator())
    _, languages, labels, words = zip(*rows) if rows else ((), (), (), ())
    return list(words), np.array(languages, np.int64), np.array(labels, np.int32)


def _release_memory() -> None:
    """Give back what training has freed; the C library would keep it for as long as the session lasts."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim is not None:
        trim(0)


def _score_counts(texts: DataFrame, known: DataFrame, net: dict) -> pa.Table:
    """Rows of each language, label and level of the network's output; levels are a hundredth apart or 1 %."""
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                buckets, at, languages = word_buckets(*text_bytes(part.column(1)))
                levels = np.rint(np.arcsinh(logits(shared.value, buckets, at).astype(float)) * LEVELS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages), pa.array(levels)], ["key", "language", "level"])

    # Texts are scored where they are read, so that the join moves numbers only.
    scored = texts.mapInArrow(run, f"key {texts.schema['key'].dataType.simpleString()}, language long, level long")
    return scored.join(known, "key").groupBy("language", "label", "level").count().toArrow()


def score(df: DataFrame, net: dict, text: str = "text") -> DataFrame:
    """``df`` with ``score``, from 0 to 1 by the text alone; a null text scores as an empty one.

    A column of ``df`` named ``score`` is replaced.
    """
    df = df.drop("score")
    shared = df.sparkSession.sparkContext.broadcast(net)
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(place)):
                part = batch.slice(low, high - low)
                buckets, at, languages = word_buckets(*text_bytes(part.column(place)))
                value = logits(shared.value, buckets, at) - shared.value["thresholds"][languages]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(1 / (1 + np.exp(-np.clip(value.astype(float), -50, 50))))], [*part.schema.names, "score"]
                )

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField("score", DoubleType())]))


def held_out(key: str = "doc_id"):
    """Rows whose labels are never learnt: a fifth of all, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a network that learns from the labels outside the held-out fifth."""
    known = labels.where("toxic is not null").where(~held_out()).select("doc_id", "toxic")
    net = fit(documents, known)
    scored = score(documents.select("doc_id", "text"), net)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
