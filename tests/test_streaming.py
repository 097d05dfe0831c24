"""Streaming queries: their final results equal the same aggregation in DuckDB."""

from __future__ import annotations

import pytest

from shiftlake.operators import release
from shiftlake.plans import jobs
from shiftlake.streaming import stream
from tests.conftest import assert_same, rows_of

CASES = [
    (jobs.streaming_shift_stats, stream.STREAMING_SHIFT_STATS_SQL),
    (jobs.entry_file_stream_ingest, release.ENTRY_FILE_STREAM_INGEST_SQL),
    (jobs.status_history_latest, stream.STATUS_HISTORY_LATEST_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_result_matches_sql(spark, data_root, folder, job, query):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), root, query)


def _arrive(spark, folder, batches, schema):
    """Write each batch as its own file, in arrival order."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_status_history_over_many_batches_with_late_and_repeated_events(spark, tmp_path):
    import datetime as dt

    d = dt.datetime
    batches = [
        [(1, "nd", d(2020, 1, 1)), (1, "ip", d(2020, 1, 5)), (2, "nd", d(2020, 2, 1))],
        [(1, "rel", d(2020, 3, 1)), (2, "rta", d(2020, 2, 10))],
        # Late (dated before what was seen), repeated, and a new deposition.
        [(1, "oh", d(2020, 2, 1)), (2, "rta", d(2020, 2, 10)), (3, "nd", d(2019, 12, 31))],
        # Same date as the latest event: the greater status text stays latest.
        [(2, "ip", d(2020, 2, 10))],
    ]
    _arrive(spark, str(tmp_path / "logtable.parquet"), batches, "depnum bigint, newstatus string, logdate timestamp_ntz")
    got = {r.depnum: (r.status, r.last_change, r.events)
           for r in stream.status_history_latest(spark, str(tmp_path), files_per_batch=1).collect()}
    assert got == {
        1: ("rel", d(2020, 3, 1), 4),
        2: ("rta", d(2020, 2, 10), 4),
        3: ("nd", d(2019, 12, 31), 1),
    }


def test_running_shift_statistics_over_many_batches_equal_one_batch(spark, tmp_path, sf0001):
    from pyspark.sql import functions as F

    shifts = spark.read.parquet(f"{sf0001}/atom_chem_shift.parquet")
    folder = str(tmp_path / "atom_chem_shift.parquet")
    for part in range(4):
        shifts.where(F.abs(F.hash("Entry_ID", "ID", "Atom_ID")) % 4 == part).coalesce(1).write.mode("append").parquet(folder)
    streamed = stream.streaming_shift_stats(spark, str(tmp_path), files_per_batch=1)
    val = F.btrim("Val", F.lit(" \t\n\r\f\u000b")).try_cast("decimal(18,6)").cast("double")
    whole = (
        spark.read.parquet(folder).where(F.col("Comp_ID").isNotNull())
        .groupBy(F.col("Comp_ID").alias("comp_id"), F.col("Atom_ID").alias("atom_id"))
        .agg(F.count(val).alias("count"), F.min(val).alias("min"), F.max(val).alias("max"),
             F.avg(val).alias("avg"), F.stddev_samp(val).alias("std"))
    )
    assert rows_of(streamed.collect()) == rows_of(whole.collect())
