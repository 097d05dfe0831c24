"""Find passages of benchmark items in a corpus.

Every ten consecutive words of an item form a window, and a document that holds a window's words
in a row has leaked it. The join is prefix-filtered: a document can only hold a window if it holds
all of its words, so one necessary word is enough to look for, and the rarest one over the whole
corpus leaves the fewest places to verify. Only those places are compared word by word. Everything
is Spark expressions and joins; the texts themselves are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.expressions import ascii_lower
from shiftlake.operators.joins import materialize, sized

WINDOW = 10
# Everything in ASCII but digits and small letters parts words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of windows that one pass over the corpus looks for; more are taken in further passes.
PASS_BYTES = 32_000_000


def alphanumeric_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters beyond ASCII, A-Z as a-z; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN, -1), "")


def item_windows(items: DataFrame, size: int = WINDOW, text: str = "text", item: str = "item_id") -> DataFrame:
    """``item``, ``window`` (128-bit mark) and ``words`` for each ``size`` consecutive words of each item.

    An item of fewer words is one window, one without words has none. Repeated windows of an item count once.
    """
    held = items.select(F.col(item).alias("item"), alphanumeric_words(F.col(text)).alias("all")).where("size(all) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1))))
    windows = held.select("item", "all", start.alias("start")).select("item", F.slice("all", F.col("start"), size).alias("words"))
    mark = F.struct(F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b"))
    return windows.select("item", mark.alias("window"), "words").distinct()


def necessary_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``window``, ``words``, and the ``word`` of it that is rarest in ``docs`` with its place ``at``.

    ``docs`` has an array column ``words``. Windows with a word that no document holds are left out.
    """
    parts = windows.select("window", "words").distinct().select("window", "words", F.posexplode("words").alias("at", "word"))
    vocabulary = sized(parts.select("word").distinct())
    # An outer explode: before an inner one Spark would split every text twice, to drop empty arrays.
    held = docs.select(F.explode_outer("words").alias("word")).join(vocabulary.side(), "word").groupBy("word").agg(F.count("*").alias("held"))
    ranked = parts.join(held, "word", "left")
    rarest = F.min(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "at", "word")).alias("rarest")
    chosen = ranked.groupBy("window").agg(rarest, F.any_value("words").alias("words")).where("rarest.held > 0")
    return chosen.select("window", "words", "rarest.word", "rarest.at")


def occurrences(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row``, ``window``, ``start`` and ``length`` of every place in ``docs`` (``row``, ``words``) that holds a window."""
    stored = materialize(wanted)
    size = F.octet_length(F.array_join("words", "")) + 24 * F.size("words") + 64
    passes = (stored.agg(F.sum(size)).first()[0] or 0) // PASS_BYTES + 1
    # Plain columns for the join, so that arrays are touched only where the word is found.
    places = docs.select("row", F.col("words").alias("text"), F.posexplode_outer("words").alias("place", "word"))

    def found(part: int) -> DataFrame:
        block = F.broadcast(stored.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part))
        start, length = F.col("place") - F.col("at"), F.size("words")
        near = places.join(block, "word").where((start >= 0) & (start + length <= F.size("text")))
        same = F.slice("text", start + 1, length) == F.col("words")
        return near.where(same).select("row", "window", start.alias("start"), length.alias("length"))

    return reduce(DataFrame.unionAll, map(found, range(passes)))


def leaked_passages(df: DataFrame, items: DataFrame, size: int = WINDOW, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` (words inside any leaked window) and ``items`` (whose windows leaked, sorted as text).

    Every row has its own result, also where keys are null or repeated. Rows and items without
    text hold nothing. An item without an id is found but not listed.
    """
    texts = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    # Rows are told apart by key and text together, as 128 bits.
    row = F.struct(F.xxhash64("key", "text").alias("a"), F.xxhash64(F.lit(1), "key", "text").alias("b"))
    docs = texts.select("key", row.alias("row"), alphanumeric_words(F.col("text")).alias("words"))
    windows = materialize(item_windows(items, size, item=item))
    places = materialize(occurrences(docs, necessary_words(windows, docs)).distinct())
    covered = places.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place")).distinct()
    hits = covered.groupBy("row").agg(F.count("*").alias("n_hit"))
    owners = sized(windows.select("window", F.col("item").cast("string").alias("item")))
    leaked = places.select("row", "window").distinct().join(owners.side(), "window").groupBy("row")
    found = sized(hits.join(leaked.agg(F.sort_array(F.collect_set("item")).alias("items")), "row", "left"))
    counted = docs.select("key", "row", F.size("words").cast("long").alias("n_words")).join(found.df, "row", "left")
    none = F.array().cast("array<string>")
    return counted.select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def contamination_report(df: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items that these come from."""
    return leaked_passages(df, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
