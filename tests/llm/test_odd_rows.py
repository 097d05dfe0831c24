"""Rows without an id, repeated rows, and extra columns named as the operators name theirs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftlake.llm import bpe, linededup, neardup, packing, pii, quality, secretscan, sharding, toxicity, vectors

LINE = "A long line of plain words that many of these documents have in common."
PROSE = " ".join(f"word{i}" for i in range(80))
# Made-up addresses and numbers. Rows 7 repeat; two documents have no id.
ROWS = [
    (7, f"{LINE}\nwrite to ann@mail.example.com"), (7, f"{LINE}\nwrite to ann@mail.example.com"),
    (None, f"{LINE}\nor to bob@mail.example.com and 10.0.0.7"), (None, f"{PROSE} cy@mail.example.com"), (None, None),
    (8, PROSE), (9, PROSE), (9, PROSE), *((i, f"{LINE}\n" + f"number {i} " * 9) for i in range(10, 15)),
]
CLASHES = ["score", "dropped", "n_lines", "n_dropped", "cleaned", "lost_percent", "key", "tree", "found", "spans", "component_id", "kept", "others"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    return rows.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHES]).repartition(3)


def test_every_row_has_one_result(docs):
    ids = Counter(i for i, _ in ROWS)
    for report in (bpe.token_digests, neardup.near_duplicates, quality.quality_report, linededup.line_report,
                   secretscan.secret_report, pii.personal_data_report, sharding.document_shards):
        assert Counter(r.doc_id for r in report(docs).collect()) == ids, report.__name__
    assert Counter(r.doc_id for r in packing.packed_documents(docs).where("start = 0").collect()) == ids


def test_personal_data_is_told_apart_by_row(docs):
    found = sorted((r.doc_id or 0, r.n_email, r.n_ip) for r in pii.personal_data_report(docs).collect() if r.n_email)
    assert found == [(0, 1, 0), (0, 1, 1), (7, 1, 0), (7, 1, 0)]


def test_operators_keep_or_replace_clashing_columns(docs):
    cleaned = linededup.drop_lines(docs, linededup.line_bitmaps(docs))
    assert sorted(cleaned.columns) == sorted(docs.columns)
    assert {r.doc_id for r in cleaned.where("n_dropped > 0").collect()} == {7, 10, 11, 12, 13}
    assert cleaned.where("dropped <> 'own dropped'").isEmpty()
    assert quality.clean_lines(docs).where("lost_percent > 0 or cleaned <> 'own cleaned'").isEmpty()
    scored = toxicity.score(docs, toxicity.train([], toxicity.np.zeros(0, int), toxicity.np.zeros(0)))
    assert sorted(scored.columns) == sorted(docs.columns) and scored.where("score between 0 and 1").count() == len(ROWS)


def test_repeated_vectors_are_counted_once_each(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (None, [-1.0, 0.0])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 3, 1, False), (1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 0, 3, True)
    ]


def test_pipeline_stages_keep_columns_and_single_documents(spark, docs, tmp_path):
    spark.createDataFrame([(8, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    found = {}
    for name in ("toxicity", "line dedup", "near-duplicates", "secrets"):
        found[name] = stages[name](spark, docs, str(tmp_path))
        assert found[name].columns == docs.columns, name
        assert found[name].where(" or ".join(f"`{c}` <> 'own {c}'" for c in CLASHES)).isEmpty(), name
    kept = Counter(r.doc_id for r in found["near-duplicates"].collect())
    # The document without an id that is a near copy of 8 goes too.
    assert kept == {None: 2, 7: 1, 8: 1, **{i: 1 for i in range(10, 15)}}
    assert stages["secrets"](spark, docs.drop("n_chars"), str(tmp_path)).columns == docs.drop("n_chars").columns
    assert found["line dedup"].count() == found["secrets"].count() == len(ROWS)
