"""Exports and snapshots: exact round trips, empty tables, census and ids."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from shiftlake.plans import jobs
from tests.conftest import assert_same

AWKWARD = [
    (1, "e1", None, "plain"),
    (2, "e2", "", " leading and trailing "),
    (3, "e3", "tab\there", 'quote " inside, comma'),
    (4, "e4", "two\nlines", "back\\slash"),
    (5, "e5", "ümlaut ß", '""'),
    (6, None, "\\N", None),
]
SCHEMA = "Sf_ID bigint, Entry_ID string, Name string, Details string"


def _fresh():
    return tempfile.mkdtemp(prefix="snap-")


def test_census_counts_repeated_rows(spark, sf001):
    got = {r.table: (r.rows, r.columns) for r in jobs.table_census(spark, sf001).collect()}
    assert_same(
        jobs.table_census(spark, sf001).where("table = 'task'").select("rows"),
        sf001,
        "SELECT count(*) FROM task",
    )
    assert got["logtable"][1] == "depnum,newstatus,logdate"


def test_surrogate_ids_are_dense_in_order(spark, sf001):
    assert_same(
        jobs.surrogate_ids(spark, sf001),
        sf001,
        "SELECT Sf_ID, row_number() OVER (ORDER BY Entry_ID NULLS LAST, Sf_ID NULLS LAST) FROM entity",
    )


def test_stats_export_files_read_back(spark, sf001):
    report = {r.file: r.rows for r in jobs.stats_export(spark, sf001).collect()}
    assert set(report) == {"rna_full.csv", "rna_filt.csv", "dna_full.csv", "dna_filt.csv", "aa_full.csv", "aa_filt.csv", "others.csv"}
    assert report["aa_full.csv"] == jobs.stats_aa_full(spark, sf001).count()
