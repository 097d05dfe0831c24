"""How far the sources of a language differ in their use of words.

Every source has a smoothed distribution over its language's terms, and two sources differ by the
sum of (p - q)^2 / q over all terms. Identical texts of a language are collapsed first: each is
tokenized once and counts as often as every source holds it. Sources are then compared sparsely:
only terms that two sources share are joined, while terms that one of them lacks are summed from
how many of its terms have each count. All figures are exact integers, p in billionths.

Terms are counted where texts are read, a slice of texts at a time, so that Spark groups a row per
term and source of a slice instead of one per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm.arrays import offsets_of, text_bytes, text_slices
from shiftlake.operators.joins import materialize, sized

LEAST_DOCUMENTS, TOP_TERMS, UNIT = 3, 200, 1_000_000_000
TEXT = ["lang", "a", "b"]
# Text counted at once inside a task.
COUNTED_BYTES = 8_000_000


def portion(count: Column, total: Column, terms: Column) -> Column:
    """1 and the billionths that ``count`` has of ``total``, with 1 added to the count of each of ``terms`` terms."""
    units = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", units, (total + terms).cast("decimal(19,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """(p - q)^2 / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def weighted_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``rows`` and ``text`` of every text: how many rows of a source hold it.

    ``docs`` has the texts ``lang``, ``source`` and ``text``. A text that occurs once in its language
    is read in place; only repeated ones are grouped, so each is shuffled once.
    """
    marked = docs.select("*", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    held = materialize(marked.groupBy(*TEXT, "source").agg(F.count("*").alias("rows")))
    repeated = sized(held.groupBy(*TEXT).agg(F.sum("rows").alias("all")).where(F.col("all") > 1).select(TEXT))
    single = marked.join(repeated.side(), TEXT, "left_anti").select("lang", "source", F.lit(1).cast("long").alias("rows"), "text")
    once = marked.join(repeated.side(), TEXT, "left_semi").groupBy(*TEXT).agg(F.any_value("text").alias("text"))
    return single.unionAll(once.join(held, TEXT).select("lang", "source", "rows", "text"))


def _letters() -> np.ndarray:
    """Letters in lower case and bytes beyond ASCII as they are; 0 for all that parts terms."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[: ord("A")] = table[ord("Z") + 1 : ord("a")] = table[ord("z") + 1 : 0x80] = 0
    return table


def terms_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, A-Z as a-z, and each text's offset among them."""
    data, offsets = text_bytes(texts)
    low = _letters()[data]
    inside = low > 0
    cut = np.zeros(len(low) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (np.append(True, ~inside)[:-1] | cut[:-1]))
    ends = np.flatnonzero(inside & (np.append(~inside, True)[1:] | cut[1:])) + 1
    places = offsets_of(ends - starts).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(low[inside]))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _slice_counts(part: pa.RecordBatch) -> pa.RecordBatch | None:
    """``term_counts`` of a few weighted texts."""
    terms, at = terms_of(part["text"])
    if not len(terms):
        return None
    langs, sources = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    n = len(terms.dictionary)
    held = np.sort(np.repeat(np.arange(len(part)), np.diff(at)) * n + terms.indices.to_numpy())
    first = _firsts(held)
    times, (text, code) = np.diff(np.append(first, len(held))), np.divmod(held[first], n)
    rows, keys = part["rows"].to_numpy()[text], group[text] * n + code
    order = np.argsort(keys)
    keys = keys[order]
    first = _firsts(keys)
    (group, code) = np.divmod(keys[first], n)
    lang, source = np.divmod(group, len(sources.dictionary))
    columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms.dictionary.take(pa.array(code))]
    sums = [pa.array(np.add.reduceat(values[order], first)) for values in (rows * times, rows)]
    return pa.RecordBatch.from_arrays([*columns, *sums], ["lang", "source", "term", "count", "documents"])


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` (occurrences) and ``documents`` of weighted texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch["text"], COUNTED_BYTES):
                found = _slice_counts(batch.slice(low, high - low))
                if found is not None:
                    yield found

    counted = texts.mapInArrow(run, "lang string, source string, term string, count long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source of the language) and ``value``, their distance.

    ``counts`` has ``p`` for each term that a source holds, ``groups`` each source's ``zero``, the
    ``p`` of a term that it lacks, and ``terms``, the number of its language's terms.
    """
    one, other = ("lang", "source", "zero"), (F.col("source").alias("item"), F.col("zero").alias("zero_b"))
    both = groups.select("lang", *other, "terms")
    pairs = groups.select(*one).join(both, "lang").where("source <> item")
    lacking = distance(F.col("zero"), F.col("zero_b"))
    base = pairs.select("lang", "source", "item", F.when(F.col("terms") > 0, F.col("terms") * lacking).otherwise(0).alias("value"))

    # What a source's own terms add while the other is taken to lack them, in both directions.
    alike = materialize(counts.groupBy("lang", "source", "p").agg(F.count("*").alias("alike")))
    alone = alike.join(groups.select(*one), ["lang", "source"]).join(both, "lang").where("source <> item")
    added = alone.select("lang", F.explode(F.array(
        F.struct("source", "item", (F.col("alike") * (distance(F.col("p"), F.col("zero_b")) - lacking)).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (F.col("alike") * (distance(F.col("zero_b"), F.col("p")) - distance(F.col("zero_b"), F.col("zero")))).alias("value")),
    )).alias("v")).select("lang", "v.*")

    # Terms that both hold: their true distance in place of the two one-sided ones.
    mine = counts.join(sized(groups.select(*one)).side(), ["lang", "source"]).select("lang", "term", "source", "p", "zero")
    theirs = mine.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("zero").alias("zero_b"))

    def shared(p: str, q: str, p0: str, q0: str) -> Column:
        p, q, p0, q0 = map(F.col, (p, q, p0, q0))
        return F.sum(distance(p, q) - distance(p, q0) - distance(p0, q) + distance(p0, q0))

    met = mine.join(theirs, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        shared("p", "q", "zero", "zero_b").alias("there"), shared("q", "p", "zero_b", "zero").alias("back")
    )
    turned = met.select("lang", F.explode(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")),
    )).alias("v")).select("lang", "v.*")
    return base.unionByName(added).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(df: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part 'pair' ranks all other sources of the language by their distance, part 'term' the
    ``top_terms`` terms that the source uses more than its language, by what they add to the
    distance from it. Terms are in ``least_documents`` documents of the language or more. Null
    texts, languages and sources count as empty; a source without terms is ranked like all others.
    """
    docs = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # All sources of a term stand together once, for its sums over the language.
    term = Window.partitionBy("lang", "term")
    found = term_counts(weighted_texts(docs)).select(
        "lang", "source", "term", "count", F.sum("count").over(term).alias("all"),
        F.sum("documents").over(term).alias("documents"), (F.col("source") == F.min("source").over(term)).alias("first"),
    )
    counts = materialize(found.where(F.col("documents") >= least_documents).drop("documents"))
    langs = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "total", "lang_total"])
    zero = F.when(F.col("terms") > 0, portion(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    groups = materialize(groups.withColumn("zero", zero))
    sizes = sized(groups.select("lang", "source", "terms", "total", "lang_total"))
    p, q = portion(F.col("count"), F.col("total"), F.col("terms")), portion(F.col("all"), F.col("lang_total"), F.col("terms"))
    counts = materialize(counts.join(sizes.side(), ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")))

    def ranked(part: str, values: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    terms = counts.where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    pairs = ranked("pair", source_distances(counts.drop("q"), groups))
    return pairs.unionAll(ranked("term", terms).where(F.col("rank") <= top_terms))
