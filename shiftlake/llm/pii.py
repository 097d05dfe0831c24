"""Personal data by pattern, and the terms that reveal it by how they occur together.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Over the whole
corpus each word is then judged by what it tells about an entity, in bits: how unexpected the
entity is in any document, and how unexpected it still is in those that hold the word. A word that
leaves almost no doubt discloses the entity even where that was removed, so it is marked too. All
steps are Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm.expressions import let
from shiftlake.operators.joins import materialize, sized

KINDS = ("email", "ip", "card", "phone", "term")
# Quantifiers are possessive and matches begin at a run's start, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# A term discloses an entity if it takes away this many bits of the entity's surprise and leaves at
# most so many, seen in so many documents that hold both.
LEAST_TOLD, MOST_LEFT, LEAST_DOCUMENTS = 2.0, 1.0, 3
# Documents without any entity that are imagined beside the given ones, so that few documents
# don't make an entity look expected.
PRIOR_DOCUMENTS = 100

SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"


def spans_of(text: Column, pattern: Column, kind: int, valid=None) -> Column:
    """Spans of the valid matches of ``pattern``, leftmost first and never overlapping."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(held: Column, part: Column) -> Column:
        begin = held["at"] + F.char_length(part["gap"])
        end = begin + F.char_length(part["hit"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("value"))
        good = part["hit"].isNotNull() & (valid(part["hit"]) if valid else F.lit(True))
        spans = F.when(good, F.concat(held["spans"], F.array(span))).otherwise(held["spans"])
        return F.struct(F.coalesce(end, begin).cast("long").alias("at"), spans.cast(f"array<{SPAN}>").alias("spans"))

    # What lies between the matches gives their places: Spark's functions return text alone.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    found = F.aggregate(parts, start, add, lambda held: held["spans"])
    return F.when(text.rlike(pattern) if isinstance(pattern, str) else F.rlike(text, pattern), found).otherwise(start["spans"])


def entity_spans(text: Column) -> Column:
    """All entities in a text, ordered by start and kind; a null text has none."""
    text = F.coalesce(text, F.lit(""))

    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    found = F.concat(
        spans_of(text, F.lit(EMAIL), 0),
        spans_of(text, F.lit(ADDRESS), 1, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        spans_of(text, F.lit(CARD), 2, lambda v: F.char_length(digits(v)).between(14, 19) & F.call_function("luhn_check", digits(v))),
        spans_of(text, F.lit(PHONE), 3, lambda v: F.char_length(digits(v)).between(10, 15)),
    )
    return F.sort_array(found)


def _terms(text: Column, between: str = r"[^\p{L}\p{N}]+") -> Column:
    """The distinct terms of a text, runs of letters and digits; a null text has none."""
    return F.array_remove(F.array_distinct(F.split(F.coalesce(text, F.lit("")), between, -1)), "")


def _alike(pairs: DataFrame, member: str, *others: str) -> DataFrame:
    """``member``, ``documents`` (its number of them) and ``alike``, the first member with exactly the same documents.

    ``pairs`` has distinct (key, member) rows; ``others`` are columns that must be equal too.
    """
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "key")).alias(f"mark_{seed}") for seed in (1, 2)]
    sets = materialize(pairs.groupBy(member, *others).agg(F.count("*").alias("documents"), *marks))
    same = ["documents", "mark_1", "mark_2", *others]
    return sets.join(sets.groupBy(*same).agg(F.min(member).alias("alike")), same).drop("mark_1", "mark_2")


def disclosing_terms(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """(key, term) for every document that holds a disclosing term.

    ``texts`` has (key, text), ``entities`` a (key, entity) row for each entity of a document; rows
    of the same key are copies of one document. Entities, and terms, of the same documents are
    judged once.
    """
    copied = sized(texts.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key"))
    once = texts.join(copied.side(), "key", "left_semi").groupBy("key").agg(F.any_value("text").alias("text"))
    texts = texts.join(copied.side(), "key", "left_anti").select("key", "text").unionAll(once)
    population = F.broadcast(texts.agg((F.count("*") + PRIOR_DOCUMENTS).alias("population")))

    pairs = entities.distinct()
    groups = _alike(pairs, "entity").where(F.col("documents") >= LEAST_DOCUMENTS).crossJoin(population)
    # Of an entity that is expected in any document no term can tell enough.
    told = F.log2(F.col("population") / F.col("documents"))
    groups = sized(groups.where((F.col("entity") == F.col("alike")) & (told >= LEAST_TOLD)).select("entity", F.col("documents").alias("of_entity"), told.alias("surprise")))
    pairs = materialize(pairs.join(groups.side(), "entity"))
    # Documents by the power of two of their entities.
    load = sized(pairs.groupBy("key").agg(F.log2(F.count("*")).cast("int").alias("load")))

    held = texts.select("key", F.explode(_terms(F.col("text"))).alias("term"))
    # Terms too rare or too common to disclose any entity go before terms and entities meet.
    most = F.broadcast(pairs.agg(F.max("of_entity").alias("most")))
    least = F.greatest(F.lit(LEAST_DOCUMENTS), F.ceil(F.col("held_in") * 2.0**-MOST_LEFT)).cast("long")
    counts = held.groupBy("term").agg(F.count("*").alias("held_in")).where(F.col("held_in") >= LEAST_DOCUMENTS)
    counts = sized(counts.withColumn("least", least).join(most, F.col("least") <= F.col("most")).drop("most"))
    # An entity's own letters and digits are no terms beside it.
    marks = "|".join(KINDS[:-1])
    others = _terms(generalise(F.col("text"), entity_spans(F.col("text"))), rf"(?:\[(?:{marks})\]|[^\p{{L}}\p{{N}}])+")
    near = texts.join(load.side(), "key").select("key", "load", F.explode(others).alias("term"))
    near = materialize(near.join(counts.side(), "term"))
    terms = sized(_alike(near, "term", "held_in", "least").where(F.col("documents") >= F.col("least")))
    near = near.join(terms.df.where("term = alike").select("term", "documents"), "term")

    # A disclosing entity is in ``least`` of the term's documents, so some of the others and one
    # more always hold it. Candidates come from those with the fewest entities.
    reached = F.sum("rows").over(Window.partitionBy("term").orderBy("load"))
    cut = near.groupBy("term", "documents", "least", "load").agg(F.count("*").alias("rows")).withColumn("reached", reached)
    cut = cut.where(F.col("reached") - F.col("rows") <= F.col("documents") - F.col("least")).select("term", "load")
    few = near.join(cut, ["term", "load"]).select("key", "term", "held_in", "least").join(pairs, "key")
    candidates = few.where(F.col("least") <= F.col("of_entity")).select("term", "entity", "held_in", "surprise", "least").distinct()
    together = candidates.join(near.select("key", "term"), "term").join(pairs.select("key", "entity"), ["key", "entity"])
    together = together.groupBy("term", "entity", "held_in", "surprise", "least").agg(F.count("*").alias("together"))
    left = F.log2(F.col("held_in") / F.col("together"))
    telling = (F.col("together") >= F.col("least")) & (left <= MOST_LEFT) & (F.col("surprise") - left >= LEAST_TOLD)
    found = together.where(telling).select(F.col("term").alias("alike")).distinct()
    disclosing = sized(terms.df.join(found, "alike", "left_semi").select("term"))
    return held.join(disclosing.side(), "term").select("key", "term")


def find_personal_data(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans``: (start, kind, end, value) by start, ``kind`` an index of ``KINDS``.

    Places count code points. A null or empty text has no spans. Every row has its own result,
    also where keys are null or repeated.
    """
    texts = df.select(F.col(key).alias("own"), F.col(text).cast("string").alias("text"))
    # Rows are told apart by key and text together, as 128 bits.
    mark = F.struct(F.xxhash64("own", "text").alias("a"), F.xxhash64(F.lit(1), "own", "text").alias("b"))
    texts = texts.select("own", "text", mark.alias("key"))
    entities = materialize(texts.select("own", "key", entity_spans(F.col("text")).alias("spans")))
    values = F.explode(F.transform("spans", lambda s: F.xxhash64(s["value"])))
    terms = disclosing_terms(texts.select("key", "text"), entities.select("key", values.alias("entity"))).groupBy("key").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    marked = texts.join(sized(terms).side(), "key")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    others = marked.select("key", spans_of(F.col("text"), pattern, KINDS.index("term")).alias("others"))
    others = sized(others.groupBy("key").agg(F.any_value("others").alias("others")))
    spans = F.when(F.col("others").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", "others")))
    return entities.select("own", "key", "spans").join(others.side(), "key", "left").select(F.col("own").alias(key), spans.alias("spans"))


def generalise(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; one mark stands for overlapping ones."""
    start = F.struct(F.lit(0).cast("long").alias("done"), F.array().cast("array<string>").alias("parts"))
    names = F.array(*map(F.lit, KINDS))

    def of_text(held: Column) -> Column:
        def add(state: Column, span: Column) -> Column:
            between = F.substring(held, (state["done"] + 1).cast("int"), (span["start"] - state["done"]).cast("int"))
            mark = F.concat(between, F.lit("["), names[span["kind"]], F.lit("]"))
            parts = F.when(span["start"] >= state["done"], F.concat(state["parts"], F.array(mark))).otherwise(state["parts"])
            return F.struct(F.greatest(state["done"], span["end"]).alias("done"), parts.alias("parts"))

        def close(state: Column) -> Column:
            rest = F.substring(held, (state["done"] + 1).cast("int"), F.char_length(held))
            return F.concat(F.array_join(state["parts"], ""), rest)

        return F.aggregate(spans, start, add, close)

    return let(text, of_text)


def personal_data_report(df: DataFrame) -> DataFrame:
    """Per document: entities of each kind, a hash of their spans, and all spans with the terms'."""

    def written(spans: Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    entities = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return find_personal_data(df).select(
        "doc_id", *map(count, range(4)), F.sha2(written(entities), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
