"""FASTA records, length filter and libraries."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from shiftlake.operators import sequences
from shiftlake.plans import jobs
from tests.conftest import assert_same

CASES = [
    (jobs.fasta_scan, sequences.FASTA_SCAN_SQL),
    (jobs.sequence_length_filter, sequences.SEQUENCE_LENGTH_FILTER_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, query):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), root, query)


def _files(spark, items):
    return spark.createDataFrame(
        [(p, bytearray(t.encode())) for p, t in items], "path string, content binary"
    )


def test_records_are_independent(spark):
    files = _files(
        spark,
        [
            ("bmr1/clean/bmr1.prot.fasta", "junk line\n>bmr1:1 first \nacd ef\nGH\n>bmr1:2\nKLM\n"),
            ("bmr2/clean/bmr2.dna.fasta", "ACGT ACGT\n"),
            ("bmr3/clean/bmr4.rna.fasta", ">x\nACGU\n"),
            ("bmr5/bmr5_3.str", ">not fasta\n"),
        ],
    )
    got = sorted(tuple(r) for r in sequences.fasta_scan(files).collect())
    assert got == [
        ("bmr1/clean/bmr1.prot.fasta", 1, "1", "aa", "bmr1:1 first", "ACDEFGH"),
        ("bmr1/clean/bmr1.prot.fasta", 2, "1", "aa", "bmr1:2", "KLM"),
    ]


def test_length_thresholds(spark):
    rows = [
        ("p", 1, "1", "aa", "h", "A" * 14 + "XX"),
        ("p", 2, "1", "aa", "h", "A" * 15),
        ("d", 1, "2", "dna", "h", "ACGT"),
        ("d", 2, "2", "dna", "h", "ACGTA"),
        ("r", 1, "3", "rna", "h", "XXXXXXXX"),
    ]
    df = spark.createDataFrame(rows, "path string, record int, entry_id string, restype string, header string, sequence string")
    kept = sorted((r.path, r.record) for r in sequences.sequence_length_filter(df).collect())
    assert kept == [("d", 2), ("p", 2)]


def test_libraries_round_trip(spark):
    seq160 = "A" * 160
    rows = [
        ("p1", 1, "10", "aa", "H" * 100, seq160),
        ("p2", 1, "11", "aa", "short", "C" * 81),
        ("d1", 1, "12", "dna", "dna one", "ACGT" * 20),
    ]
    df = spark.createDataFrame(rows, "path string, record int, entry_id string, restype string, header string, sequence string")
    out = tempfile.mkdtemp(prefix="lib-")
    folder = os.path.join(out, "libs")
    report = {r.path: (r.header_line, r.lines) for r in sequences.write_libraries(df, folder).collect()}
    assert report == {"p1": (">" + "H" * 79, 2), "p2": (">short", 2), "d1": (">dna one", 1)}
    texts = {}
    for restype in ("aa", "dna", "rna"):
        texts[restype] = open(os.path.join(folder, f"{restype}.fasta")).read()
    assert texts["rna"] == "" and len(glob.glob(os.path.join(folder, "*"))) == 3
    assert texts["aa"] == ">" + "H" * 79 + "\n" + "A" * 80 + "\n" + "A" * 80 + "\n>short\n" + "C" * 80 + "\nC\n"
    assert texts["dna"] == ">dna one\n" + "ACGT" * 20 + "\n"
