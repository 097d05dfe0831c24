"""The toxicity classifier by held-out accuracy, vector links against brute force, and the pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shiftlake.llm import toxicity, vectors
from shiftlake.llm.arrays import text_bytes


def test_classifier_learns_what_marks_a_label(spark):
    # Invented words: "grumbel..." marks a toxic text.
    random = np.random.default_rng(5)
    rows = []
    for i in range(900):
        words = [f"w{random.integers(300)}" for _ in range(random.integers(5, 60))]
        if i % 3 == 0:
            words[random.integers(len(words))] = f"Grumbel{random.choice(['ed', 'ing', 's'])}"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(1000, None, 0), (1001, "", None), (1002, "word " * 20000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    unseen = [(found[i].predicted, label) for i, _, label in rows[:900] if found[i].held_out]
    assert np.mean([a == b for a, b in unseen]) > 0.95


def test_words_of_few_texts_are_learnt():
    # Invented words: each of the five that mark a toxic text stands in 12 of 3,000 texts.
    random = np.random.default_rng(5)
    marks = ["grumbel", "zornak", "plixor", "wuttel", "kremsch"]
    texts = [" ".join(f"w{random.integers(300)}" for _ in range(20)) + (f" {marks[i % 5]}" if i < 60 else "") for i in range(3000)]
    unseen = [" ".join(f"w{random.integers(300)}" for _ in range(20)) for _ in range(100)]
    buckets, at, languages = toxicity.word_buckets(*text_bytes(pa.array(texts)))
    net = toxicity.train([buckets[a:b] for a, b in zip(at, at[1:])], languages, (np.arange(3000) < 60).astype(np.float32))
    buckets, at, _ = toxicity.word_buckets(*text_bytes(pa.array([*unseen, *(f"{unseen[0]} {m}" for m in marks)])))
    scores = toxicity.logits(net, buckets, at)
    assert scores[100:].min() > np.quantile(scores[:100], 0.95)


def test_a_language_with_few_toxic_rows_has_its_own_threshold(spark, monkeypatch):
    # A network that gives "harsh" 2 and "mild" 1; only in the Spanish rows is "mild" toxic.
    net = {name: np.zeros_like(value) for name, value in toxicity.new_network().items()}
    for word, value in (("mild", 1), ("harsh", 2)):
        net["words"][toxicity.word_buckets(*text_bytes(pa.array([word])))[0][0, 0], 0] = value
    net["filters1"][0, 0, 0] = net["weights"][0] = 1
    net["thresholds"] = np.zeros(5, np.float32)
    monkeypatch.setattr(toxicity, "train", lambda *_: net)
    rows = [(i, f"the {'harsh' if i % 4 == 0 else 'mild'} and of", int(i % 4 == 0)) for i in range(2000)]
    rows += [(i, f"el {'mild' if i % 10 == 0 else 'plain'} los las", int(i % 10 == 0)) for i in range(2000, 2150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), sample=50)["thresholds"]
    english, spanish = (found[list(toxicity.FUNCTION_WORDS).index(k)] for k in ("en", "es"))
    assert 0 < spanish < 1 < english < 2


def test_training_texts_are_read_by_the_partition(spark, monkeypatch):
    table = spark.range(400).selectExpr("id as doc_id", "concat('made up text ', id % 7) as text", "int(id % 2) as toxic")
    collected, trained = [], []
    whole = type(table).toArrow
    monkeypatch.setattr(type(table), "toArrow", lambda df: collected.append(df.columns) or whole(df))
    monkeypatch.setattr(toxicity, "train", lambda words, *_: trained.extend(words) or toxicity.new_network() | {"thresholds": np.zeros(5, np.float32)})
    toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert len(trained) > 200 and all(len(w) == 4 + max(toxicity.WIDTHS) for w in trained)
    assert collected and not any("words" in columns for columns in collected)


def test_codes_prove_some_links_and_leave_the_close_ones_open():
    random = np.random.default_rng(3)
    base = random.normal(size=(30, 24))
    whole = vectors.unit(np.repeat(base, 6, axis=0) + random.normal(size=(180, 24)) * 0.33)
    tile = vectors.Tile(np.arange(180), np.ones(180, np.int64), *vectors.quantise(whole))
    proven, _, unsure = vectors.tile_links(tile, tile, True, 0.9)
    decided, _, _ = vectors.tile_links(tile, tile, True, 0.9, (whole, whole))
    assert proven.any() and unsure.any() and not unsure.all()
    assert (proven + decided == (whole @ whole.T >= 0.9).sum(axis=1) - 1).all()
    # The open vectors alone, in another order, give the same answers.
    some = np.flatnonzero(unsure)[::-1]
    part = vectors.Tile(*(column[some] for column in tile))
    assert (vectors.tile_links(part, part, True, 0.9, (whole[some], whole[some]))[0] == decided[some]).all()


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 64)
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 16))
    # Pairs on both sides of the threshold, and very close to it.
    near = base[random.integers(0, 40, 200)] + random.normal(size=(200, 16)) * random.choice([0.05, 0.4, 0.5], (200, 1))
    rows = [[float(x) for x in v] for v in np.vstack([base, near, base[:9], base[:3] * 7])]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[own].min() for own in links])
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links[i].sum() - 1, group[i], group[i] == i)
    for i in range(len(rows), len(rows) + len(odd)):
        assert tuple(found[i]) == (i, 0, i, True)


@pytest.fixture(scope="module")
def stages(spark, sf0001):
    docs, out = spark.read.parquet(f"{sf0001}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001))
        out[name] = docs
    return out


def test_stages_hand_on_whole_documents(spark, sf0001, stages):
    columns = spark.read.parquet(f"{sf0001}/documents.parquet").columns
    for name, docs in list(stages.items())[:-1]:
        assert docs.columns == columns, name
        assert docs.where("n_chars <> char_length(text)").isEmpty()
    masked, packed = stages["secrets"], stages["packing"]
    assert packed.select("doc_id").distinct().count() == masked.count() > 0
    assert masked.where("text rlike 'AKIA[A-Z0-9]{12}'").isEmpty()
