"""Data-quality and volume profiles of the shift table.

All per-entry measures are partial aggregations, so the entry that holds a
large share of the table is summed map-side. Exact medians and global ranks
use the distributed positions of ``ranking`` rather than single-task windows
or collected lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.constants import AMINO_ACIDS, FAMILIES, STANDARD_RESIDUES
from shiftlake.functions.scalar import strip_ws
from shiftlake.operators.joins import materialize, sized
from shiftlake.operators.ranking import dense_rank_desc, with_global_position
from shiftlake.operators.screening import checked_ids, drop_entries
from shiftlake.operators.stats import merged_stats, partial_stats, shift_rows, sigma_bounds

# A plain decimal number: optional sign, digits, optionally a point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _flag(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def shift_value_audit(shifts: DataFrame) -> DataFrame:
    """Per entry: rows, and rows whose value is missing, padded or not a number."""
    val = F.col("Val")
    return shifts.groupBy(F.col("Entry_ID").alias("entry_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        _flag(val.isNull()).alias("null_vals"),
        _flag(val.isNotNull() & (val != strip_ws(val))).alias("padded_vals"),
        _flag(val.isNotNull() & ~strip_ws(val).rlike(PLAIN_NUMBER)).alias("bad_vals"),
    )


def duplicate_shift_rows(shifts: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns equal, nulls equal) with their copy count.

    Exact in two steps, so whole rows are not shuffled: a 64-bit hash of
    every row is counted first (8-byte keys, aggregated map-side), and only
    rows whose hash occurs more than once are grouped by all their columns.
    Distinct rows that share a hash are told apart by that second grouping.
    The list of repeated hashes is broadcast only when its checked size allows.
    """
    hashed = shifts.withColumn("_h", F.xxhash64(*shifts.columns))
    repeated = sized(hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h"))
    candidates = hashed.join(repeated.side(), "_h", "left_semi").drop("_h")
    return (
        candidates.groupBy(*shifts.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.col("Entry_ID").alias("entry_id"),
            F.col("Assigned_chem_shift_list_ID").alias("list_id"),
            F.col("ID").alias("id"),
            F.col("Comp_ID").alias("comp_id"),
            F.col("Atom_ID").alias("atom_id"),
            F.col("Val").alias("val"),
            "copies",
        )
    )


def entry_family_counts(shifts: DataFrame) -> DataFrame:
    """Per entry: rows of each residue family and of other residues."""
    comp = F.col("Comp_ID")
    cols = [_flag(comp.isin(list(res))).alias(name) for name, res in FAMILIES.items()]
    cols.append(_flag(comp.isNotNull() & ~comp.isin(list(STANDARD_RESIDUES))).alias("other"))
    return shifts.groupBy(F.col("Entry_ID").alias("entry_id")).agg(*cols)


def entry_shift_summary(shifts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per entry family counts and whether each family's screens exclude it.

    ``exclusions`` are (family, entry_id) rows; they are folded to one row of
    flags per entry before the join, so both join sides have one row per entry.
    """
    flags = exclusions.groupBy("entry_id").agg(
        *[F.max((F.col("family") == name).cast("int")).alias(f"_x_{name}") for name in FAMILIES]
    )
    joined = entry_family_counts(shifts).join(flags, "entry_id", "left")
    return joined.select(
        "entry_id",
        "rna",
        "dna",
        "aa",
        "other",
        *[F.coalesce(F.col(f"_x_{name}") == 1, F.lit(False)).alias(f"excluded_{name}") for name in FAMILIES],
    )


def hot_entry_profile(shifts: DataFrame) -> DataFrame:
    """Per entry: row count, share of all rows, and dense rank by rows (largest first)."""
    # One pass over the shift table: the per-entry counts (one row per entry)
    # are stored once and feed both the total and the ranking.
    per_entry = materialize(
        shifts.groupBy(F.col("Entry_ID").alias("entry_id")).agg(F.count(F.lit(1)).alias("rows"))
    )
    total = per_entry.agg(F.sum("rows")).first()[0] or 0
    ranked = dense_rank_desc(per_entry, "rows", "rank")
    share = F.col("rows") / F.lit(total) if total else F.lit(None).cast("double")
    return ranked.select("entry_id", "rows", share.cast("double").alias("share"), "rank")


def approx_shift_quantiles(shifts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (residue, atom): exact value count and approximate 5th/50th/95th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so it runs as a
    partial aggregation; its rank error is at most n/accuracy.
    """
    rows = shift_rows(shifts).where(F.col("comp_id").isNotNull() & F.col("val").isNotNull())
    q = F.percentile_approx(F.col("val").cast("double"), [0.05, 0.5, 0.95], accuracy)
    return (
        rows.groupBy("comp_id", "atom_id")
        .agg(F.count("val").alias("n"), q.alias("_q"))
        .select("comp_id", "atom_id", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p05", "p50", "p95"))])
    )


def approx_entries_per_group(shifts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (residue, atom): exact row count and HyperLogLog++ count of distinct entries."""
    return (
        shifts.where(F.col("Comp_ID").isNotNull())
        .groupBy(F.col("Comp_ID").alias("comp_id"), F.col("Atom_ID").alias("atom_id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("Entry_ID", rsd).alias("entries"))
    )


def iterative_sigma_screen(shifts: DataFrame, residues=AMINO_ACIDS, sigma: float = 8):
    """Repeat the sigma entry screen on surviving entries until it removes nobody.

    Returns (statistics of the survivors, number of rounds that removed
    entries). The shift table is read once, into per-(entry, group) partial
    statistics; every round then works on that much smaller table: group
    statistics are merged from the surviving entries' partials, and an entry
    has a value beyond a group's bounds exactly when its min or max does.
    Each round's exclusion list is materialised, which keeps lineage short.
    """
    partials = materialize(partial_stats(shift_rows(shifts, residues)))
    excluded = checked_ids(partials.select("entry_id").limit(0))
    rounds = 0
    while True:
        kept = drop_entries(partials, excluded)
        stats = sized(merged_stats(kept))
        bounds = sigma_bounds(stats.df, sigma)
        bounds = F.broadcast(bounds) if stats.small else bounds
        beyond = kept.join(bounds, (F.col("comp_id") == F.col("b_comp")) & (F.col("atom_id") == F.col("b_atom")))
        removed = checked_ids(
            beyond.where((F.col("min") < F.col("lo")) | (F.col("max") > F.col("hi"))).select("entry_id").distinct()
        )
        if removed.rows == 0:
            return stats.df, rounds
        rounds += 1
        excluded = checked_ids(excluded.df.unionByName(removed.df))


def entry_reference_offset(shifts: DataFrame, residues=AMINO_ACIDS, atom_type: str = "C") -> DataFrame:
    """Per entry: median deviation of its shifts from the archive group means.

    The median is exact. Rows are put in (entry, deviation) order with
    distributed global positions; each entry's first position and count give
    the positions of its middle value(s), which are fetched by a join on the
    unique position. No entry's rows are ever gathered into one task.
    """
    rows = shift_rows(shifts, residues).where((F.col("atom_type") == atom_type) & F.col("val").isNotNull())
    rows = rows.select("entry_id", "comp_id", "atom_id", F.col("val").cast("double").alias("x"))
    means = sized(rows.groupBy("comp_id", "atom_id").agg(F.avg("x").alias("_mean")))
    devs = rows.join(means.side(), ["comp_id", "atom_id"]).select(
        "entry_id", (F.col("x") - F.col("_mean")).alias("dev")
    )
    placed = with_global_position(devs, [F.col("entry_id"), F.col("dev")], "pos")
    per_entry = placed.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("start"))
    middle = per_entry.select(
        "entry_id",
        "n",
        F.explode(
            F.array_distinct(
                F.array(
                    F.col("start") + F.expr("(n + 1) div 2") - 1,
                    F.col("start") + F.expr("n div 2"),
                )
            )
        ).alias("pos"),
    )
    picked = placed.select("pos", "dev").join(middle, "pos")
    return picked.groupBy("entry_id", "n").agg(F.avg("dev").alias("offset")).select("entry_id", "n", "offset")


# DuckDB SQL stating what the exact audit queries return (used by the tests).
_WS = "E' \\t\\n\\r\\f\\x0b'"

SHIFT_VALUE_AUDIT_SQL = f"""
SELECT Entry_ID AS entry_id, count(*) AS rows,
       count(*) FILTER (WHERE Val IS NULL) AS null_vals,
       count(*) FILTER (WHERE Val IS NOT NULL AND Val <> trim(Val, {_WS})) AS padded_vals,
       count(*) FILTER (WHERE Val IS NOT NULL
                        AND NOT regexp_full_match(trim(Val, {_WS}), '[+-]?[0-9]+([.][0-9]+)?')) AS bad_vals
FROM atom_chem_shift GROUP BY Entry_ID
"""

DUPLICATE_SHIFT_ROWS_SQL = """
SELECT Entry_ID, Assigned_chem_shift_list_ID, ID, Comp_ID, Atom_ID, Val, count(*) AS copies
FROM atom_chem_shift
GROUP BY Entry_ID, Assigned_chem_shift_list_ID, ID, Comp_index_ID, Comp_ID, Atom_ID,
         Atom_type, Atom_isotope_number, Val, Val_err, Ambiguity_code
HAVING count(*) > 1
"""

HOT_ENTRY_PROFILE_SQL = """
SELECT entry_id, rows, rows / sum(rows) OVER () AS share,
       CAST(dense_rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM (SELECT Entry_ID AS entry_id, count(*) AS rows FROM atom_chem_shift GROUP BY Entry_ID) e
"""

ENTRY_REFERENCE_OFFSET_SQL = f"""
WITH r AS (
  SELECT Entry_ID AS entry_id, Comp_ID AS comp_id, Atom_ID AS atom_id,
         CAST(TRY_CAST(trim(Val, {_WS}) AS DECIMAL(18,6)) AS DOUBLE) AS x
  FROM atom_chem_shift
  WHERE Atom_type = 'C' AND Comp_ID IN ({", ".join("'" + a + "'" for a in AMINO_ACIDS)})
    AND TRY_CAST(trim(Val, {_WS}) AS DECIMAL(18,6)) IS NOT NULL
), m AS (SELECT comp_id, atom_id, avg(x) AS mean FROM r GROUP BY comp_id, atom_id)
SELECT entry_id, count(*) AS n, median(x - mean) AS offset
FROM r JOIN m USING (comp_id, atom_id) GROUP BY entry_id
"""
