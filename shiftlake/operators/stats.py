"""Grouped chemical-shift statistics and outlier counts.

The shift table is the large fact table. Grouping is by (residue, atom), a
key with few distinct values, so every aggregation here is a partial
(map-side) aggregation followed by a tiny exchange; the per-group result is
then joined back to the rows through a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.constants import (
    OUTLIER_SIGMA,
    STANDARD_RESIDUES,
    STAT_SCALE,
    STAT_TYPE,
    VALUE_TYPE,
)
from shiftlake.functions.scalar import shift_value
from shiftlake.operators.joins import Sized, sized

GROUP = ("comp_id", "atom_id")


def shift_rows(
    shifts: DataFrame,
    residues: Iterable[str] | None = None,
    *,
    others: bool = False,
    value_type: str = VALUE_TYPE,
) -> DataFrame:
    """Project the shift table to (entry_id, comp_id, atom_id, atom_type, val).

    ``residues`` keeps one family (exact residue codes); ``others`` keeps
    every non-null residue outside the standard families. Rows with a null
    residue belong to no family. The filter is on a stored column, so it is
    pushed into the Parquet scan.
    """
    df = shifts
    if residues is not None:
        df = df.where(F.col("Comp_ID").isin(list(residues)))
    elif others:
        df = df.where(F.col("Comp_ID").isNotNull() & ~F.col("Comp_ID").isin(list(STANDARD_RESIDUES)))
    return df.select(
        F.col("Entry_ID").alias("entry_id"),
        F.col("Comp_ID").alias("comp_id"),
        F.col("Atom_ID").alias("atom_id"),
        F.col("Atom_type").alias("atom_type"),
        shift_value("Val", value_type).alias("val"),
    )


def relabel_pseudo_atoms(rows: DataFrame, rules) -> DataFrame:
    """Rename equivalent methyl/amine protons to their pseudo-atom label."""
    if not rules:
        return rows
    expr: Column | None = None
    for residue, members, label in rules:
        cond = (F.col("comp_id") == residue) & F.col("atom_id").isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return rows.withColumn("atom_id", expr.otherwise(F.col("atom_id")))


def group_stats(rows: DataFrame, rules=(), value_type: str = VALUE_TYPE) -> DataFrame:
    """Per (comp_id, atom_id): count, min, max, rounded mean and sample deviation.

    ``rules`` are the pseudo-atom rules already applied to ``rows``: their
    (residue, label) groups report the value count divided by the number of
    members, truncated, while the other measures pool all values.
    """
    agg = rows.groupBy(*GROUP).agg(
        F.count("val").alias("n"),
        F.min("val").alias("min"),
        F.max("val").alias("max"),
        F.avg("val").alias("mean"),
        F.stddev_samp("val").alias("sd"),
    )
    return _published(agg, rules, value_type)


def _published(agg: DataFrame, rules, value_type: str) -> DataFrame:
    """Groups with their ``n``, ``min``, ``max``, ``mean`` and ``sd`` as the statistics report them."""
    count: Column = F.col("n")
    if rules:
        expr = None
        for residue, members, label in rules:
            cond = (F.col("comp_id") == residue) & (F.col("atom_id") == label)
            value = F.expr(f"n div {len(members)}")
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        count = expr.otherwise(F.col("n"))
    return agg.select(
        *GROUP,
        count.cast("bigint").alias("count"),
        F.col("min").cast(value_type).alias("min"),
        F.col("max").cast(value_type).alias("max"),
        F.round(F.col("mean"), STAT_SCALE).cast(STAT_TYPE).alias("avg"),
        F.round(F.col("sd"), STAT_SCALE).cast(STAT_TYPE).alias("std"),
    )


def probe_atom(rules) -> Column:
    """The raw atom whose rows stand for a group when counting outliers.

    A pseudo-atom label is probed by its first member, chosen by label alone
    within the family; any other group is probed by its own atom name.
    """
    expr: Column | None = None
    seen = set()
    for _residue, members, label in rules:
        if label in seen:
            continue
        seen.add(label)
        cond = F.col("atom_id") == label
        expr = F.when(cond, F.lit(members[0])) if expr is None else expr.when(cond, F.lit(members[0]))
    return F.col("atom_id") if expr is None else expr.otherwise(F.col("atom_id"))


def sigma_bounds(stats: DataFrame, sigma: float, rules=()) -> DataFrame:
    """(comp_id, probe, atom_id, lo, hi) for groups with a deviation."""
    width = F.col("std") * F.lit(sigma)
    return stats.where(F.col("std").isNotNull()).select(
        F.col("comp_id").alias("b_comp"),
        probe_atom(rules).alias("b_probe"),
        F.col("atom_id").alias("b_atom"),
        (F.col("avg") - width).alias("lo"),
        (F.col("avg") + width).alias("hi"),
    )


def outlier_hits(products: dict[str, tuple[Sized, tuple]], rows: DataFrame, sigma: float = OUTLIER_SIGMA) -> DataFrame:
    """(product, comp_id, atom_id, hits): rows strictly outside avg ± sigma·std of a group.

    ``products`` are statistics with their pseudo-atom rules; all are counted in one pass over
    ``rows``, the raw population. A collapsed group counts only its probe atom's rows.
    """
    bounds = reduce(DataFrame.unionAll, (
        sigma_bounds(stats.df, sigma, rules).withColumn("product", F.lit(name)) for name, (stats, rules) in products.items()
    ))
    small = all(stats.small for stats, _ in products.values())
    bounds = F.broadcast(bounds) if small else bounds
    return (
        rows.join(bounds, (rows.comp_id == F.col("b_comp")) & (rows.atom_id == F.col("b_probe")))
        .where((F.col("val") < F.col("lo")) | (F.col("val") > F.col("hi")))
        .groupBy("product", F.col("b_comp").alias("comp_id"), F.col("b_atom").alias("atom_id"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def with_outliers(stats: Sized, hits: DataFrame) -> DataFrame:
    """``stats`` with ``num_outliers`` from the (comp_id, atom_id, hits) of that product; 0 where there are none."""
    hits = F.broadcast(hits) if stats.small else hits
    return stats.df.join(hits, list(GROUP), "left").select(
        *stats.df.columns, F.coalesce(F.col("hits"), F.lit(0)).cast("int").alias("num_outliers")
    )


def outlier_counts(stats: Sized, rows: DataFrame, rules=(), sigma: float = OUTLIER_SIGMA) -> DataFrame:
    """Add ``num_outliers``, the outliers among all of ``rows``; groups with a null deviation get 0."""
    return with_outliers(stats, outlier_hits({"": (stats, rules)}, rows, sigma).drop("product"))


def checked_stats(rows: DataFrame, rules=()) -> Sized:
    """Group statistics materialised with a checked row count."""
    return sized(group_stats(rows, rules))


# Key of the mergeable partial statistics: the element stands in it for range rules.
PARTIAL_KEY = ("entry_id", "comp_id", "atom_id", "atom_type")


def partial_stats(rows: DataFrame) -> DataFrame:
    """Per (entry, residue, atom, element): value count, min, max, exact sum, and the sums of values and squares.

    Merging these rows gives the group statistics without reading the shift
    rows again, and an entry's min and max tell whether any of its values
    lies outside given bounds. The table has one row per entry and group,
    far fewer than the shift rows, and the aggregation is partial map-side,
    so a dominant entry never lands whole in one task.
    """
    x = F.col("val").cast("double")
    n, mean = F.count("val"), F.avg(x)
    return rows.groupBy(*PARTIAL_KEY).agg(
        F.count("val").alias("n"),
        F.min("val").alias("min"),
        F.max("val").alias("max"),
        F.sum("val").alias("sum"),
        (mean * n).alias("x"),
        (F.var_pop(x) * n + n * mean * mean).alias("xx"),
    )


def merged_partials(partials: DataFrame, rules=()) -> DataFrame:
    """``partial_stats`` rows merged per (comp_id, atom_id); the result can be merged further in the same way."""
    return relabel_pseudo_atoms(partials, rules).groupBy(*GROUP).agg(
        F.sum("n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("sum").cast("decimal(28,6)").alias("sum"),
        F.sum("x").alias("x"),
        F.sum("xx").alias("xx"),
    )


def merged_stats(partials: DataFrame, rules=(), value_type: str = VALUE_TYPE) -> DataFrame:
    """Group statistics (as ``group_stats``) merged from ``partial_stats`` or ``merged_partials`` rows.

    The mean is the exact decimal sum over the count, rounded as ``avg``
    rounds; the deviation pools the partial squared deviations and those of
    the partial means.
    """
    agg = merged_partials(partials, rules)
    mean = F.when(F.col("n") > 0, (F.col("sum") / F.col("n").cast("decimal(20,0)")).cast("decimal(22,10)"))
    spread = F.greatest(F.col("xx") - F.col("x") * F.col("x") / F.col("n"), F.lit(0.0))
    sd = F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1)))
    return _published(agg.withColumn("mean", mean).withColumn("sd", sd), rules, value_type)
