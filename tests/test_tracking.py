"""Tracking queries checked against DuckDB SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime

import pytest

from shiftlake.operators import tracking
from shiftlake.plans import jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.released_ids, tracking.RELEASED_IDS_SQL),
    (jobs.deposition_ids, tracking.DEPOSITION_IDS_SQL),
    (jobs.withdrawn_ids, tracking.WITHDRAWN_IDS_SQL),
    (jobs.queue_on_hold, tracking.QUEUE_ON_HOLD_SQL),
    (jobs.queue_in_process, tracking.QUEUE_IN_PROCESS_SQL),
    (jobs.queue_last_returned, tracking.QUEUE_LAST_RETURNED_SQL),
    (jobs.processing_queue, tracking.PROCESSING_QUEUE_SQL),
    (jobs.queue_report, tracking.QUEUE_REPORT_SQL),
    (jobs.pdb_links, tracking.PDB_LINKS_SQL),
    (jobs.deposition_turnaround, tracking.DEPOSITION_TURNAROUND_SQL),
    (jobs.deposition_backlog, tracking.DEPOSITION_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, data_root, job, query):
    root = f"{data_root}/odd"
    queued_without_number = duck(root, f"SELECT count(*) FROM ({tracking.PROCESSING_QUEUE_SQL}) q "
                                       "WHERE accession IS NULL AND trim(status) <> ''")[0][0]
    if job is jobs.queue_report and queued_without_number:
        # The published queue needs an accession number on every row.
        with pytest.raises(Exception, match="without accession"):
            job(spark, root).collect()
        return
    assert_same(job(spark, root), root, query)


ENTRYLOG_SCHEMA = (
    "depnum bigint, accession bigint, status string, onhold_status string, nmr_dep_code string, "
    "pdb_code string, submission_date date, accession_date date"
)


def test_pdb_link_tokens(spark):
    d = datetime.date(2020, 1, 1)
    log = spark.createDataFrame(
        [
            (1, 100, "rel", None, "x", "1abc, 2def", d, d),
            (2, 101, "rel", None, "x", "1abc,,1abc", d, d),
            (3, 102, "rel", None, "x", "?", d, d),
            (4, 103, "rel", None, "x", " . ", d, d),
            (5, 104, "rel", None, "x", "104", d, d),
            (6, 1, "rel", None, "x", "9zzz", d, d),
            (7, 105, "REL", None, "x", "5abc", d, d),
        ],
        ENTRYLOG_SCHEMA,
    )
    got = [tuple(r) for r in tracking.pdb_links(log).collect()]
    assert got == [("100", "1ABC"), ("100", "2DEF"), ("101", "1ABC"), ("101", "1ABC")]


def test_queue_labels(spark):
    d = datetime.date(2020, 1, 1)
    log = spark.createDataFrame(
        [
            (1, 10, "oh", "Pub", None, None, d, None),
            (2, 11, "oh_2", "wwPDB", None, None, d, None),
            (3, 12, "oh", " 2021-01-01 ", None, None, d, None),
            (4, 13, "oh", "  ", None, None, d, None),
            (5, 14, "rta", None, None, None, d, None),
            (6, 15, "ip", None, None, None, d, None),
            (7, 16, "obs", None, None, None, None, None),
        ],
        ENTRYLOG_SCHEMA,
    )
    ts = datetime.datetime
    hist = spark.createDataFrame(
        [(i, "nd", ts(2020, 1, 1)) for i in range(1, 7)]
        + [(5, "rta", ts(2020, 2, 1)), (5, "rta", ts(2020, 3, 1)), (5, "RTA", ts(2020, 4, 1))],
        "depnum bigint, newstatus string, logdate timestamp_ntz",
    )
    got = sorted(tuple(r) for r in tracking.queue_report(log, hist).collect())
    assert got == [
        ("10", d, "Y", "On publication", None),
        ("11", d, "Y", "On release of PDB structure", None),
        ("12", d, "Y", "2021-01-01", None),
        ("13", d, "Y", None, None),
        ("14", d, "N", "Returned to author", datetime.date(2020, 3, 1)),
        ("15", d, "N", "Being processed", None),
        ("16", datetime.date(1969, 12, 31), "N", "Withdrawn", None),
    ]


def test_deposition_turnaround_hand_built(spark):
    d = datetime.datetime
    events = spark.createDataFrame(
        [
            (1, "nd", d(2020, 1, 1, 9)), (1, "nd", d(2020, 1, 3)),   # a second deposit event
            (1, "rel", d(2019, 12, 1)),                               # dated before the deposit
            (1, " REL ", d(2020, 3, 1, 23)), (1, "rel", d(2020, 3, 1, 23)), (1, "rel", d(2020, 5, 1)),
            (2, "nd", d(2021, 6, 1)), (2, "ip", d(2021, 6, 2)),       # never released
            (3, "rel", d(2022, 1, 1)),                                # no deposit event
        ],
        "depnum bigint, newstatus string, logdate timestamp_ntz",
    )
    entrylog = spark.createDataFrame([(1, 15000), (3, 16000)], "depnum bigint, accession bigint")
    got = {r.depnum: tuple(r)[1:] for r in tracking.deposition_turnaround(entrylog, events).collect()}
    assert got == {
        1: (15000, d(2020, 1, 1, 9), d(2020, 3, 1, 23), 60),
        2: (None, d(2021, 6, 1), None, None),
    }
