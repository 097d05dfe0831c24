"""Deposition tracking: released and withdrawn ids, the processing queue, PDB links.

Inputs are the tracking tables ``entrylog`` (current state per deposition)
and ``logtable`` (status history). History is reduced per deposition with a
partial aggregation before it meets ``entrylog``, so the join carries one
row per deposition rather than every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.constants import (
    LABEL_ON_PDB_RELEASE,
    LABEL_ON_PUBLICATION,
    LABEL_PROCESSING,
    LABEL_RETURNED,
    LABEL_WITHDRAWN,
    WITHDRAWN_DEFAULT_DATE,
)
from shiftlake.functions.scalar import blank, strip_ws

QUEUE_KEY = ("accession", "submission_date", "status", "onhold_status")


def released_ids(entrylog: DataFrame) -> DataFrame:
    """Accession numbers (as text) of depositions whose status starts with 'rel'."""
    return entrylog.where(F.col("status").startswith("rel") & F.col("accession").isNotNull()).select(
        F.col("accession").cast("string").alias("entry_id")
    )


def deposition_ids(entrylog: DataFrame) -> DataFrame:
    """The published deposition-to-accession table (deposition code left empty)."""
    code = F.col("nmr_dep_code")
    keep = (
        F.col("accession").isNotNull()
        & ~blank(code)
        & ~F.lower(code).contains("based_on_existing")
    )
    return entrylog.where(keep).select(
        F.lit("").alias("depno"), F.col("accession").cast("string").alias("accno")
    )


def withdrawn_ids(entrylog: DataFrame) -> DataFrame:
    """Obsolete and withdrawn entries with the date they left the archive."""
    return entrylog.where(F.col("status").isin("obs", "awd") & F.col("accession").isNotNull()).select(
        F.col("accession").cast("string").alias("entry_id"),
        F.coalesce(
            F.col("submission_date"), F.col("accession_date"), F.lit(WITHDRAWN_DEFAULT_DATE).cast("date")
        ).alias("date"),
    )


def _deposited(logtable: DataFrame) -> DataFrame:
    """Depositions with at least one initial-deposit ('nd') history event."""
    return logtable.where(F.col("newstatus") == "nd").select("depnum").distinct()


def queue_on_hold(entrylog: DataFrame, logtable: DataFrame) -> DataFrame:
    """Held depositions that have an initial-deposit event."""
    return (
        entrylog.where(F.col("status").startswith("oh"))
        .join(_deposited(logtable), "depnum", "left_semi")
        .select(*QUEUE_KEY)
        .distinct()
    )


def queue_in_process(entrylog: DataFrame, logtable: DataFrame) -> DataFrame:
    """Depositions with an initial-deposit event and no final, held or returned status."""
    s = F.col("status")
    keep = (
        s.isNotNull()
        & ~s.isin("awd", "obs", "sa", "nd")
        & ~s.startswith("oh")
        & ~s.startswith("rel")
        & ~s.startswith("rta")
    )
    return (
        entrylog.where(keep)
        .join(_deposited(logtable), "depnum", "left_semi")
        .select(*QUEUE_KEY)
        .distinct()
    )


def queue_last_returned(entrylog: DataFrame, logtable: DataFrame) -> DataFrame:
    """Depositions returned to their authors, with the latest return date."""
    returned = (
        logtable.where(F.col("newstatus") == "rta")
        .groupBy("depnum")
        .agg(F.max("logdate").alias("last_rta"))
    )
    return (
        entrylog.where(F.col("status").startswith("rta"))
        .join(returned, "depnum")
        .groupBy(*QUEUE_KEY)
        .agg(F.max("last_rta").alias("returned"))
    )


def processing_queue(entrylog: DataFrame, logtable: DataFrame) -> DataFrame:
    """Held, in-process and returned depositions in one distinct list."""
    no_date = F.lit(None).cast("timestamp_ntz").alias("returned")
    return (
        queue_on_hold(entrylog, logtable).select(*QUEUE_KEY, no_date)
        .unionByName(queue_in_process(entrylog, logtable).select(*QUEUE_KEY, no_date))
        .unionByName(queue_last_returned(entrylog, logtable))
        .distinct()
    )


def label_queue(queue: DataFrame) -> DataFrame:
    """Public labels of queue rows: hold flag, status text and return date.

    Rows with a blank status are dropped; a row without an accession number
    fails the job, because the published table requires one.
    """
    s = F.lower(strip_ws("status"))
    reason = F.col("onhold_status")
    reason_text = F.when(blank(reason), F.lit(None)).otherwise(strip_ws(reason))
    held = s.contains("oh")
    returned = s.contains("rta")
    return queue.where(~blank("status")).select(
        F.when(F.col("accession").isNull(), F.raise_error(F.lit("queue row without accession number")))
        .otherwise(F.col("accession").cast("string"))
        .alias("accno"),
        F.col("submission_date").alias("received"),
        F.when(held, F.lit("Y")).otherwise(F.lit("N")).alias("onhold"),
        F.when(held & F.lower(reason).contains("pub"), F.lit(LABEL_ON_PUBLICATION))
        .when(held & F.lower(reason).contains("wwpdb"), F.lit(LABEL_ON_PDB_RELEASE))
        .when(held, reason_text)
        .when(returned, F.lit(LABEL_RETURNED))
        .otherwise(F.lit(LABEL_PROCESSING))
        .alias("status"),
        F.when(~held & returned, F.col("returned").cast("date")).alias("released"),
    )


def queue_report(entrylog: DataFrame, logtable: DataFrame) -> DataFrame:
    """The public processing-queue table: labelled queue plus withdrawn entries."""
    withdrawn = withdrawn_ids(entrylog).select(
        F.col("entry_id").alias("accno"),
        F.col("date").alias("received"),
        F.lit("N").alias("onhold"),
        F.lit(LABEL_WITHDRAWN).alias("status"),
        F.lit(None).cast("date").alias("released"),
    )
    return label_queue(processing_queue(entrylog, logtable)).unionByName(withdrawn)


def deposition_turnaround(entrylog: DataFrame, logtable: DataFrame) -> DataFrame:
    """Per deposition with an initial-deposit event: when it was deposited and first released.

    ``deposited`` is the earliest 'nd' event, ``released`` the earliest 'rel'
    event on or after it (statuses compared trimmed and lower-cased), and
    ``days`` the calendar days between the two dates (null while
    unreleased). Repeated and late events are harmless: only minima are
    kept. Release events are first reduced to distinct (deposition, date)
    pairs map-side, so a deposition with very many events is deduplicated
    before the join, where adaptive execution splits a still-skewed key.
    """
    status = F.lower(strip_ws("newstatus"))
    deposited = logtable.where(status == "nd").groupBy("depnum").agg(F.min("logdate").alias("deposited"))
    releases = logtable.where(status == "rel").select("depnum", F.col("logdate").alias("_rel")).distinct()
    released = (
        releases.join(deposited, "depnum")
        .where(F.col("_rel") >= F.col("deposited"))
        .groupBy("depnum")
        .agg(F.min("_rel").alias("released"))
    )
    out = deposited.join(released, "depnum", "left").join(entrylog.select("depnum", "accession"), "depnum", "left")
    return out.select(
        "depnum",
        "accession",
        "deposited",
        "released",
        F.datediff(F.col("released").cast("date"), F.col("deposited").cast("date")).alias("days"),
    )


def pdb_links(entrylog: DataFrame, start: int = 1) -> DataFrame:
    """(entry_id, pdb_id) pairs of released entries, one row per recorded code.

    Codes are upper-cased and split at commas and white space; empty tokens
    are skipped and repeated codes kept. Ordered by entry number.
    """
    code = strip_ws("pdb_code")
    keep = (
        F.col("status").startswith("rel")
        & (F.col("accession") > F.lit(start))
        & F.col("pdb_code").isNotNull()
        & ~code.isin("", "?", ".")
        & (code != F.col("accession").cast("string"))
    )
    return (
        entrylog.where(keep)
        .select(
            "accession",
            F.explode(F.regexp_extract_all(F.upper(F.col("pdb_code")), F.lit(r"[^,\s]+"), 0)).alias("pdb_id"),
        )
        .orderBy("accession")
        .select(F.col("accession").cast("string").alias("entry_id"), "pdb_id")
    )


def deposition_backlog(logtable: DataFrame) -> DataFrame:
    """(month, status, depositions): how many depositions stood in each status at every month's end.

    Each deposition adds one to its last status of a month and takes it away again in the month of
    its next one, so the history is reduced to changes per month before they are summed up. Months
    without a change repeat the numbers before them.
    """
    latest = F.max(F.struct("logdate", "newstatus"))["newstatus"].alias("status")
    held = logtable.groupBy("depnum", F.trunc("logdate", "month").alias("month")).agg(latest)
    until = F.lead("month").over(Window.partitionBy("depnum").orderBy("month"))
    steps = F.array(F.struct("month", F.lit(1).alias("step")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("step")))
    changes = held.withColumn("until", until).select("status", F.inline(steps)).where("month is not null")
    changes = changes.groupBy("status", "month").agg(F.sum("step").alias("change"))
    last = F.broadcast(logtable.agg(F.trunc(F.max("logdate"), "month").alias("last")))
    by_month = Window.partitionBy("status").orderBy("month")
    totals = changes.crossJoin(last).select(
        "status", "month", F.sum("change").over(by_month).alias("depositions"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), "last").alias("to"),
    )
    months = F.explode(F.sequence("month", "to", F.expr("interval 1 month"))).alias("month")
    return totals.where("depositions > 0").select(months, "status", "depositions")


# DuckDB SQL stating what the tracking queries return (used by the tests).
RELEASED_IDS_SQL = """
SELECT CAST(accession AS VARCHAR) AS entry_id FROM entrylog
WHERE starts_with(status, 'rel') AND accession IS NOT NULL
"""

DEPOSITION_IDS_SQL = """
SELECT '' AS depno, CAST(accession AS VARCHAR) AS accno FROM entrylog
WHERE accession IS NOT NULL AND nmr_dep_code IS NOT NULL
  AND trim(nmr_dep_code, E' \\t\\n\\r\\f\\x0b') <> ''
  AND NOT contains(lower(nmr_dep_code), 'based_on_existing')
"""

WITHDRAWN_IDS_SQL = """
SELECT CAST(accession AS VARCHAR) AS entry_id,
       coalesce(submission_date, accession_date, DATE '1969-12-31') AS date
FROM entrylog WHERE status IN ('obs', 'awd') AND accession IS NOT NULL
"""

QUEUE_ON_HOLD_SQL = """
SELECT DISTINCT accession, submission_date, status, onhold_status FROM entrylog e
WHERE starts_with(status, 'oh')
  AND EXISTS (SELECT 1 FROM logtable l WHERE l.depnum = e.depnum AND l.newstatus = 'nd')
"""

QUEUE_IN_PROCESS_SQL = """
SELECT DISTINCT accession, submission_date, status, onhold_status FROM entrylog e
WHERE status IS NOT NULL AND status NOT IN ('awd', 'obs', 'sa', 'nd')
  AND NOT starts_with(status, 'oh') AND NOT starts_with(status, 'rel') AND NOT starts_with(status, 'rta')
  AND EXISTS (SELECT 1 FROM logtable l WHERE l.depnum = e.depnum AND l.newstatus = 'nd')
"""

QUEUE_LAST_RETURNED_SQL = """
SELECT e.accession, e.submission_date, e.status, e.onhold_status, max(l.logdate) AS returned
FROM entrylog e JOIN logtable l ON l.depnum = e.depnum
WHERE starts_with(e.status, 'rta') AND l.newstatus = 'rta'
GROUP BY e.accession, e.submission_date, e.status, e.onhold_status
"""

PROCESSING_QUEUE_SQL = f"""
SELECT *, CAST(NULL AS TIMESTAMP) AS returned FROM ({QUEUE_ON_HOLD_SQL}) a
UNION
SELECT *, CAST(NULL AS TIMESTAMP) AS returned FROM ({QUEUE_IN_PROCESS_SQL}) b
UNION
SELECT * FROM ({QUEUE_LAST_RETURNED_SQL}) c
"""

QUEUE_REPORT_SQL = f"""
WITH q AS (
  SELECT *, lower(trim(status, E' \\t\\n\\r\\f\\x0b')) AS s,
         nullif(trim(onhold_status, E' \\t\\n\\r\\f\\x0b'), '') AS reason
  FROM ({PROCESSING_QUEUE_SQL}) pq
  WHERE trim(status, E' \\t\\n\\r\\f\\x0b') <> ''
)
SELECT CAST(accession AS VARCHAR) AS accno, submission_date AS received,
       CASE WHEN contains(s, 'oh') THEN 'Y' ELSE 'N' END AS onhold,
       CASE WHEN contains(s, 'oh') THEN
              CASE WHEN contains(lower(onhold_status), 'pub') THEN 'On publication'
                   WHEN contains(lower(onhold_status), 'wwpdb') THEN 'On release of PDB structure'
                   ELSE reason END
            WHEN contains(s, 'rta') THEN 'Returned to author'
            ELSE 'Being processed' END AS status,
       CASE WHEN NOT contains(s, 'oh') AND contains(s, 'rta') THEN CAST(returned AS DATE) END AS released
FROM q
UNION ALL
SELECT entry_id, date, 'N', 'Withdrawn', CAST(NULL AS DATE) FROM ({WITHDRAWN_IDS_SQL}) w
"""

PDB_LINKS_SQL = """
SELECT CAST(accession AS VARCHAR) AS entry_id, t.tok AS pdb_id
FROM entrylog,
     LATERAL (SELECT unnest(regexp_extract_all(upper(pdb_code), '[^,\\s]+')) AS tok) t
WHERE starts_with(status, 'rel') AND accession > 1 AND pdb_code IS NOT NULL
  AND trim(pdb_code, E' \\t\\n\\r\\f\\x0b') NOT IN ('', '?', '.')
  AND trim(pdb_code, E' \\t\\n\\r\\f\\x0b') <> CAST(accession AS VARCHAR)
"""

DEPOSITION_TURNAROUND_SQL = """
WITH d AS (SELECT depnum, min(logdate) AS deposited FROM logtable
           WHERE lower(trim(newstatus, E' \\t\\n\\r\\f\\x0b')) = 'nd' GROUP BY depnum),
r AS (SELECT d.depnum, min(l.logdate) AS released FROM d JOIN logtable l
      ON l.depnum = d.depnum AND lower(trim(l.newstatus, E' \\t\\n\\r\\f\\x0b')) = 'rel' AND l.logdate >= d.deposited
      GROUP BY d.depnum)
SELECT d.depnum, e.accession, d.deposited, r.released,
       CAST(CAST(r.released AS DATE) - CAST(d.deposited AS DATE) AS INTEGER) AS days
FROM d LEFT JOIN r ON r.depnum = d.depnum LEFT JOIN entrylog e ON e.depnum = d.depnum
"""

DEPOSITION_BACKLOG_SQL = """
WITH m AS (
  SELECT unnest(generate_series(date_trunc('month', min(logdate)), date_trunc('month', max(logdate)), INTERVAL 1 MONTH)) AS month
  FROM logtable
), s AS (
  SELECT m.month, l.newstatus AS status,
         row_number() OVER (PARTITION BY m.month, l.depnum ORDER BY l.logdate DESC, l.newstatus DESC) AS place
  FROM m JOIN logtable l ON l.logdate < m.month + INTERVAL 1 MONTH
)
SELECT CAST(month AS DATE) AS month, status, count(*) AS depositions FROM s WHERE place = 1 GROUP BY ALL
"""
