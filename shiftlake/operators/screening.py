"""Entry screens that decide which depositions enter the filtered statistics.

Each screen returns a one-column DataFrame of distinct ``entry_id``. The
``distinct`` is a partial aggregation, so the one entry that holds a large
share of all rows is deduplicated map-side and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.constants import AMINO_ACIDS, EXCLUSION_SIGMA, FAMILIES, RANGE_RULES
from shiftlake.operators.joins import Sized, sized
from shiftlake.operators.stats import sigma_bounds


def aromatic_entries(chem_comp: DataFrame, chem_comp_bond: DataFrame) -> DataFrame:
    """Entries with a component flagged aromatic, by itself or any of its bonds.

    A component qualifies only together with at least one bond row of the
    same entry; comparisons are exact. The bonds are first reduced to one row
    per (entry, component) with a flag, which shrinks the join input.
    """
    bonds = chem_comp_bond.groupBy(
        F.col("Entry_ID").alias("b_entry"), F.col("Comp_ID").alias("b_comp")
    ).agg(
        F.max(
            ((F.col("Aromatic_flag") == "yes") | (F.col("Value_order") == "AROM")).cast("int")
        ).alias("bond_aromatic")
    )
    comps = chem_comp.select(
        F.col("Entry_ID").alias("entry_id"),
        F.col("ID").alias("c_id"),
        F.coalesce((F.col("Aromatic") == "yes").cast("int"), F.lit(0)).alias("comp_aromatic"),
    )
    joined = comps.join(
        bonds, (F.col("b_entry") == F.col("entry_id")) & (F.col("b_comp") == F.col("c_id"))
    )
    return (
        joined.where((F.col("comp_aromatic") == 1) | (F.col("bond_aromatic") == 1))
        .select("entry_id")
        .distinct()
    )


def paramagnetic_entries(entity: DataFrame) -> DataFrame:
    """Entries with an entity marked exactly ``Paramagnetic='yes'``."""
    return (
        entity.where(F.col("Paramagnetic") == "yes")
        .select(F.col("Entry_ID").alias("entry_id"))
        .distinct()
    )


def global_exclusions(chem_comp: DataFrame, chem_comp_bond: DataFrame, entity: DataFrame) -> DataFrame:
    """Aromatic-ligand entries plus paramagnetic entries."""
    return (
        aromatic_entries(chem_comp, chem_comp_bond)
        .unionByName(paramagnetic_entries(entity))
        .where(F.col("entry_id").isNotNull())
        .distinct()
    )


def _rule_violation(rule, lowest: str = "val", highest: str = "val") -> Column:
    residues, atoms, atom_type, except_atoms, low, high = rule
    cond = F.lit(True)
    if residues is not None:
        cond = cond & F.col("comp_id").isin(list(residues))
    if atoms is not None:
        cond = cond & F.col("atom_id").isin(list(atoms))
    if atom_type is not None:
        cond = cond & (F.col("atom_type") == atom_type)
    if except_atoms:
        cond = cond & ~F.col("atom_id").isin(list(except_atoms))
    outside = F.lit(False)
    if low is not None:
        outside = outside | (F.col(lowest) < F.lit(low))
    if high is not None:
        outside = outside | (F.col(highest) > F.lit(high))
    return cond & outside


def range_rule_screen(aa_rows: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """Entries with an amino-acid value outside a physical range rule.

    All rules are OR-ed into one predicate, so the table is scanned once.
    ``aa_rows`` are amino-acid rows from ``shift_rows``.
    """
    violation = reduce(lambda a, b: a | b, [_rule_violation(r) for r in rules])
    return (
        aa_rows.where(F.col("comp_id").isin(list(AMINO_ACIDS)) & F.col("val").isNotNull() & violation)
        .select("entry_id")
        .distinct()
    )


def screen_entries(
    rows: DataFrame,
    stats: Sized,
    sigma: float = EXCLUSION_SIGMA,
    rules=(),
    by_family: bool = False,
    lowest: str = "val",
    highest: str = "val",
) -> DataFrame:
    """Entries beyond avg ± sigma·std of their group, or breaking a range rule, in one pass.

    ``rows`` are single values, or partial statistics whose smallest and largest values are the
    columns ``lowest`` and ``highest``.

    ``rows`` are joined to the (size-checked) group bounds with a left join,
    so rows of groups without a deviation can still break a range rule.
    With ``by_family`` the rows may span several residue families and the
    result is (family, entry_id): families are disjoint sets of residues and
    groups are per residue, so one pass screens every family separately.
    """
    bounds = sigma_bounds(stats.df, sigma)
    bounds = F.broadcast(bounds) if stats.small else bounds
    joined = rows.join(bounds, (rows.comp_id == F.col("b_comp")) & (rows.atom_id == F.col("b_atom")), "left")
    beyond = F.col("lo").isNotNull() & ((F.col(lowest) < F.col("lo")) | (F.col(highest) > F.col("hi")))
    if rules:
        broken = reduce(lambda a, b: a | b, [_rule_violation(r, lowest, highest) for r in rules])
        beyond = beyond | (F.col("comp_id").isin(list(AMINO_ACIDS)) & F.col(lowest).isNotNull() & broken)
    keys = [family_of(F.col("comp_id")).alias("family"), "entry_id"] if by_family else ["entry_id"]
    return joined.where(beyond).select(*keys).distinct()


def for_every_family(ids: DataFrame, families=tuple(FAMILIES)) -> DataFrame:
    """(family, entry_id): each listed entry once per family, without a join."""
    names = F.array(*[F.lit(f) for f in families])
    return ids.select(F.explode(names).alias("family"), "entry_id")


def drop_entries(rows: DataFrame, excluded: Sized, by_family: bool = False) -> DataFrame:
    """Remove all rows of the listed entries; a row without an entry id stays.

    With ``by_family`` the list is (family, entry_id) and applies to the rows of that family only.
    """
    if by_family:
        rows = rows.withColumn("family", family_of(F.col("comp_id")))
    return rows.join(excluded.side(), ["family", "entry_id"] if by_family else "entry_id", "left_anti")


def checked_ids(ids: DataFrame) -> Sized:
    """Materialise an id list; null ids are removed (they match nothing)."""
    return sized(ids.where(F.col("entry_id").isNotNull()).distinct())


def family_of(comp: Column) -> Column:
    """The family name of a residue column ('rna', 'dna', 'aa' or null)."""
    expr = None
    for name, residues in FAMILIES.items():
        cond = comp.isin(list(residues))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
