"""Structured Streaming versions of the running archive statistics.

Each query reads a table folder as a stream of arriving Parquet files,
keeps its aggregation state in the state store, and hands every micro-batch
to ``foreachBatch``, which writes the batch's rows under the run's output
folder. Progress and state live in a checkpoint under the shared checkpoint
folder, so a restarted query (or one that lost executors) resumes exactly
where it stopped. ``run_until_caught_up`` processes everything available and
stops, which is how the batch tests drive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.functions.scalar import shift_value
from shiftlake.session import new_run_folder
from shiftlake.sources.files import classify_paths


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


# Files taken into one micro-batch: large enough that a backlog of many files
# is processed in few batches, small enough to bound one batch's work.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` as they arrive."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, name: str, mode: str) -> str:
    """Run a streaming aggregation over everything available; return its output folder.

    Every micro-batch is written to ``<output>/batch=<epoch>``.
    """
    spark = stream.sparkSession
    out = new_run_folder(spark, name)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={epoch}")

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return out


def _has_batches(spark: SparkSession, out: str) -> bool:
    """Whether a run wrote any batch; a stream without input writes none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/batch=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def latest_complete(spark: SparkSession, out: str, schema) -> DataFrame:
    """The last batch of a complete-mode query (the full result)."""
    if not _has_batches(spark, out):
        return spark.createDataFrame([], schema)
    batches = spark.read.parquet(out)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == last).drop("batch")


def latest_updates(spark: SparkSession, out: str, keys, schema) -> DataFrame:
    """Fold update-mode batches: for each key, its row from the latest batch that changed it."""
    if not _has_batches(spark, out):
        return spark.createDataFrame([], schema)
    batches = spark.read.parquet(out)
    values = [c for c in batches.columns if c not in (*keys, "batch")]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


STATS_SCHEMA = "comp_id string, atom_id string, count bigint, min double, max double, avg double, std double"


def streaming_shift_stats(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running per residue-atom statistics of the shift table read as a stream."""
    shifts = table_stream(spark, root, "atom_chem_shift", files_per_batch)
    val = shift_value("Val").cast("double")
    agg = (
        shifts.where(F.col("Comp_ID").isNotNull())
        .groupBy(F.col("Comp_ID").alias("comp_id"), F.col("Atom_ID").alias("atom_id"))
        .agg(
            F.count(val).alias("count"),
            F.min(val).alias("min"),
            F.max(val).alias("max"),
            F.avg(val).alias("avg"),
            F.stddev_samp(val).alias("std"),
        )
    )
    out = run_until_caught_up(agg, "streaming_shift_stats", "complete")
    return latest_complete(spark, out, STATS_SCHEMA)


FILES_SCHEMA = "archive string, problem string, files bigint, bytes bigint"


def entry_file_stream_ingest(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Arriving entry files counted by archive and naming problem."""
    arriving = table_stream(spark, root, "entry_file", files_per_batch).select("path", "length")
    agg = classify_paths(arriving, keep=("length",)).groupBy("archive", "problem").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )
    out = run_until_caught_up(agg, "entry_file_stream_ingest", "complete")
    return latest_complete(spark, out, FILES_SCHEMA)


STATUS_SCHEMA = "depnum bigint, status string, last_change timestamp_ntz, events bigint"


def status_history_latest(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Latest status per deposition from the status-history events, read as a stream.

    The latest event is the one with the greatest date (then the greatest
    status text); late events still count and win only with a greater date.
    The state holds one small row per deposition; update mode emits only the
    depositions that changed in each micro-batch.
    """
    events = table_stream(spark, root, "logtable", files_per_batch)
    agg = events.groupBy("depnum").agg(
        F.max(F.struct("logdate", "newstatus")).alias("_last"), F.count(F.lit(1)).alias("events")
    ).select(
        "depnum",
        F.col("_last.newstatus").alias("status"),
        F.col("_last.logdate").alias("last_change"),
        "events",
    )
    out = run_until_caught_up(agg, "status_history_latest", "update")
    return latest_updates(spark, out, ["depnum"], STATUS_SCHEMA)


# DuckDB SQL stating the final results of the streaming queries (used by the tests).
STREAMING_SHIFT_STATS_SQL = """
SELECT Comp_ID AS comp_id, Atom_ID AS atom_id, count(x) AS count, min(x) AS min, max(x) AS max,
       avg(x) AS avg, stddev_samp(x) AS std
FROM (SELECT Comp_ID, Atom_ID, CAST(TRY_CAST(trim(Val, E' \\t\\n\\r\\f\\x0b') AS DECIMAL(18,6)) AS DOUBLE) AS x
      FROM atom_chem_shift WHERE Comp_ID IS NOT NULL) s
GROUP BY Comp_ID, Atom_ID
"""

STATUS_HISTORY_LATEST_SQL = """
SELECT depnum, arg_max(newstatus, (logdate, newstatus)) AS status, max(logdate) AS last_change, count(*) AS events
FROM logtable GROUP BY depnum
"""
