"""The published chemical-shift statistics products.

One ``ShiftStatistics`` object builds every product over the same inputs and
shares the pieces that several products need (unfiltered statistics,
exclusion lists). Shared pieces are materialised once in the checkpoint
folder with a checked size, so the large shift table is scanned only for the
aggregations themselves and the lineage of each product stays short.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.constants import (
    FAMILIES,
    OUTLIER_SIGMA,
    RANGE_RULES,
    STANDARD_RESIDUES,
    STATS_FILES,
    STAT_TYPE,
    pseudo_atoms_for,
)
from shiftlake.operators.joins import Sized, materialize, sized
from shiftlake.operators.screening import (
    checked_ids,
    drop_entries,
    family_of,
    for_every_family,
    global_exclusions,
    screen_entries,
)
from shiftlake.operators.stats import (
    checked_stats,
    group_stats,
    merged_partials,
    merged_stats,
    outlier_counts,
    outlier_hits,
    partial_stats,
    relabel_pseudo_atoms,
    shift_rows,
    sigma_bounds,
    with_outliers,
)
from shiftlake.operators.store import TableStore
from shiftlake.sources.csv import WRITE_OPTIONS
from shiftlake.sources.folders import write_single_file

# Families whose published tables collapse pseudo-atoms.
COLLAPSED = {"rna": False, "dna": True, "aa": True}

# Names the three families together, where partial statistics are asked for.
STANDARD = "standard"

# The web table each published statistics product is served from.
WEB_TABLES = (
    ("stats_rna_full", "web.cs_stat_rna_full"),
    ("stats_rna_filtered", "web.cs_stat_rna_filt"),
    ("stats_dna_full", "web.cs_stat_dna_full"),
    ("stats_dna_filtered", "web.cs_stat_dna_filt"),
    ("stats_aa_full", "web.cs_stat_aa_full"),
    ("stats_aa_filtered", "web.cs_stat_aa_filt"),
    ("stats_nonstandard", "web.cs_stat_others"),
)


class ShiftStatistics:
    """Statistics products over one archive's shift, component and entity tables."""

    def __init__(
        self,
        atom_chem_shift: DataFrame,
        chem_comp: DataFrame | None = None,
        chem_comp_bond: DataFrame | None = None,
        entity: DataFrame | None = None,
    ):
        self.shifts = atom_chem_shift
        self.chem_comp = chem_comp
        self.chem_comp_bond = chem_comp_bond
        self.entity = entity
        self._partials: dict[str | None, DataFrame] = {}
        self._excluded: dict[str, Sized] = {}

    # -- inputs -----------------------------------------------------------
    def rows(self, family: str) -> DataFrame:
        """Parsed rows of one family; the family filter is pushed into the scan."""
        return shift_rows(self.shifts, FAMILIES[family])

    def rules(self, family: str):
        return pseudo_atoms_for(FAMILIES[family]) if COLLAPSED[family] else ()

    def partials(self, family: str | None = None) -> DataFrame:
        """Partial statistics of one family, of the three (``STANDARD``) or of all residues.

        The shift table is read once for them. Once those of all residues or of the three families
        exist, every family's are taken from them.
        """
        if family not in self._partials:
            residues = STANDARD_RESIDUES if family == STANDARD else FAMILIES.get(family)
            for wider in (None, STANDARD):
                if family and wider in self._partials:
                    return self._partials[wider].where(F.col("comp_id").isin(list(residues)))
            rows = shift_rows(self.shifts, residues) if family else shift_rows(self.shifts).where(F.col("comp_id").isNotNull())
            self._partials[family] = materialize(partial_stats(rows))
        return self._partials[family]

    @cached_property
    def groups(self) -> DataFrame:
        """Partial statistics of all residues, merged over the entries: one row per group, written once."""
        return materialize(merged_partials(self.partials()))

    @cached_property
    def kept_groups(self) -> DataFrame:
        """Those of the three families, merged over the entries that pass the screens of the family."""
        excluded = checked_ids(self.exclusions_by_family())
        return materialize(merged_partials(drop_entries(self.partials(STANDARD), excluded, by_family=True)))

    def kept(self, family: str) -> DataFrame:
        """Partial statistics of one family's entries that pass every screen.

        Where the families share one pass over the shift table, they are also screened together.
        """
        if None in self._partials or STANDARD in self._partials:
            return self.kept_groups.where(F.col("comp_id").isin(list(FAMILIES[family])))
        return drop_entries(self.partials(family), self.excluded(family))

    # -- screens ----------------------------------------------------------
    @cached_property
    def global_excluded(self) -> DataFrame:
        if self.chem_comp is None or self.chem_comp_bond is None or self.entity is None:
            raise ValueError("filtered statistics need chem_comp, chem_comp_bond and entity")
        return global_exclusions(self.chem_comp, self.chem_comp_bond, self.entity)

    def screened(self, family: str | None = None, rules=()) -> DataFrame:
        """Entries of one family, or (family, entry_id) of all, beyond 8σ of the unfiltered groups or outside ``rules``."""
        partials = self.partials(family or STANDARD)
        stats = sized(merged_stats(partials))
        return screen_entries(partials, stats, rules=rules, by_family=family is None, lowest="min", highest="max")

    def excluded(self, family: str) -> Sized:
        """Global list + the family's 8σ list (+ range rules for amino acids)."""
        if family not in self._excluded:
            screened = self.screened(family, RANGE_RULES if family == "aa" else ())
            self._excluded[family] = checked_ids(self.global_excluded.unionByName(screened))
        return self._excluded[family]

    def sigma_excluded_by_family(self) -> DataFrame:
        """(family, entry_id) of the 8σ screen of every family."""
        return self.screened().where(F.col("entry_id").isNotNull())

    def exclusions_by_family(self) -> DataFrame:
        """(family, entry_id): the complete exclusion list of every family; the global list applies to each."""
        listed = for_every_family(self.global_excluded).unionByName(self.screened(rules=RANGE_RULES))
        return listed.where(F.col("entry_id").isNotNull()).distinct()

    # -- per-entry view ------------------------------------------------------
    def entry_contributions(self) -> DataFrame:
        """What each entry adds to each published group of the three families.

        One row per (family, comp_id, atom_id, entry_id) where the entry has
        rows in the group, the group named as published (pseudo-atoms
        collapsed for DNA and amino acids):

        - ``values``: the entry's non-null values pooled into the group;
        - ``share``: ``values`` over all values of the group (null when the
          group has none);
        - ``outliers``: the entry's values counted in the full product's
          ``num_outliers`` (beyond avg ± 3·std, probe atom only);
        - ``kept``: whether the filtered product keeps the entry.

        All families share two passes over the shift table: the partial
        statistics and the outliers. The per-(group, entry) totals are partial
        aggregations, so a dominant entry is summed map-side.
        """
        rules = tuple(r for f in FAMILIES if COLLAPSED[f] for r in self.rules(f))
        rows = shift_rows(self.shifts, STANDARD_RESIDUES)
        partials = self.partials().where(F.col("comp_id").isin(list(STANDARD_RESIDUES)))
        full = sized(merged_stats(partials, rules))
        bounds = None
        for family in FAMILIES:
            part = sigma_bounds(full.df.where(F.col("comp_id").isin(list(FAMILIES[family]))), OUTLIER_SIGMA, self.rules(family))
            bounds = part if bounds is None else bounds.unionByName(part)
        # One row per (residue, probe atom) listing the groups it is probed for,
        # so the join keeps one row per shift row. Bounds and totals have at
        # most one row per group of ``full``, whose size is checked.
        probes = bounds.groupBy("b_comp", "b_probe").agg(F.collect_list(F.struct("b_atom", "lo", "hi")).alias("groups"))
        probes = F.broadcast(probes) if full.small else probes

        labelled = relabel_pseudo_atoms(rows.withColumn("raw_atom", F.col("atom_id")), rules)
        joined = labelled.join(
            probes, (F.col("comp_id") == F.col("b_comp")) & (F.col("raw_atom") == F.col("b_probe")), "left"
        )
        # A row adds its value to its own group and one outlier to every group
        # whose bounds it falls outside of as that group's probe.
        own = F.struct(
            F.col("atom_id").alias("g_atom"),
            F.col("val").isNotNull().cast("long").alias("v"),
            F.lit(0).cast("long").alias("o"),
        )
        hits = F.filter("groups", lambda g: (F.col("val") < g["lo"]) | (F.col("val") > g["hi"]))
        charged = F.transform(
            hits, lambda g: F.struct(g["b_atom"].alias("g_atom"), F.lit(0).cast("long").alias("v"), F.lit(1).cast("long").alias("o"))
        )
        records = F.when(F.col("groups").isNull(), F.array(own)).otherwise(F.concat(F.array(own), charged))
        per_entry = (
            joined.select(family_of(F.col("comp_id")).alias("family"), "comp_id", "entry_id", F.explode(records).alias("r"))
            .groupBy("family", "comp_id", F.col("r.g_atom").alias("atom_id"), "entry_id")
            .agg(F.sum("r.v").alias("values"), F.sum("r.o").alias("outliers"))
        )
        per_entry = materialize(per_entry)
        totals = per_entry.groupBy("family", "comp_id", "atom_id").agg(F.sum("values").alias("_total"))
        totals = F.broadcast(totals) if full.small else totals
        excluded = sized(
            self.exclusions_by_family().select("family", "entry_id", F.lit(True).alias("_excluded"))
        )
        out = per_entry.join(totals, ["family", "comp_id", "atom_id"]).join(
            excluded.side(), ["family", "entry_id"], "left"
        )
        return out.select(
            "family",
            "comp_id",
            "atom_id",
            "entry_id",
            F.col("values").cast("long").alias("values"),
            F.when(F.col("_total") > 0, F.col("values") / F.col("_total")).cast("double").alias("share"),
            F.col("outliers").cast("long").alias("outliers"),
            F.col("_excluded").isNull().alias("kept"),
        )

    def screening_impact(self) -> DataFrame:
        """What the entry screens change in each published group of the three families.

        One row per (family, comp_id, atom_id) of the full statistics:
        ``full_count`` and ``filtered_count`` as published (``filtered_count``
        is 0 when screening removes the whole group), ``removed`` their
        difference, and ``avg_change`` / ``std_change``, the filtered minus the
        full rounded mean and deviation (null where either side has none).
        Everything is merged from the partial statistics, so the shift table is read once.
        """
        rules = tuple(r for f in FAMILIES if COLLAPSED[f] for r in self.rules(f))
        rows = self.partials().where(F.col("comp_id").isin(list(STANDARD_RESIDUES)))
        excluded = sized(self.exclusions_by_family())
        tagged = rows.withColumn("family", family_of(F.col("comp_id")))
        kept = tagged.join(excluded.side(), ["family", "entry_id"], "left_anti")
        full = merged_stats(rows, rules)
        filtered = merged_stats(kept.drop("family"), rules).select(
            "comp_id", "atom_id",
            F.col("count").alias("_count"), F.col("avg").alias("_avg"), F.col("std").alias("_std"),
        )
        # Both sides hold one row per residue-atom group.
        joined = full.join(filtered, ["comp_id", "atom_id"], "left")
        filtered_count = F.coalesce(F.col("_count"), F.lit(0)).cast("bigint")
        return joined.select(
            family_of(F.col("comp_id")).alias("family"),
            "comp_id",
            "atom_id",
            F.col("count").alias("full_count"),
            filtered_count.alias("filtered_count"),
            (F.col("count") - filtered_count).alias("removed"),
            (F.col("_avg") - F.col("avg")).cast(STAT_TYPE).alias("avg_change"),
            (F.col("_std") - F.col("std")).cast(STAT_TYPE).alias("std_change"),
        )

    # -- products -----------------------------------------------------------
    def full_stats(self, family: str) -> Sized:
        """Statistics of all entries, pseudo-atoms collapsed where published so."""
        rules = self.rules(family)
        if None in self._partials:
            return sized(merged_stats(self.groups.where(F.col("comp_id").isin(list(FAMILIES[family]))), rules))
        return checked_stats(relabel_pseudo_atoms(self.rows(family), rules), rules)

    def filtered_stats(self, family: str) -> Sized:
        """Statistics of the entries that pass every screen."""
        return sized(merged_stats(self.kept(family), self.rules(family)))

    def full(self, family: str) -> DataFrame:
        """All entries, with outliers."""
        return outlier_counts(self.full_stats(family), self.rows(family), self.rules(family))

    def filtered(self, family: str) -> DataFrame:
        """Screened entries; outliers counted over all rows (excluded included)."""
        return outlier_counts(self.filtered_stats(family), self.rows(family), self.rules(family))

    def validator(self, family: str) -> DataFrame:
        """Screened entries, no collapsing, no outlier counts."""
        return merged_stats(self.kept(family))

    def nonstandard(self) -> DataFrame:
        """Residues outside the standard families, unscreened."""
        if None in self._partials:
            return merged_stats(self.groups.where(~F.col("comp_id").isin(list(STANDARD_RESIDUES))))
        return group_stats(shift_rows(self.shifts, others=True))

    def published(self) -> dict[str, DataFrame]:
        """All seven published products by name, from two passes over the shift table.

        The first yields the partial statistics that every product and screen is merged from, the
        second counts the outliers of all products.
        """
        self.partials()
        stats = {}
        for family in FAMILIES:
            stats[f"stats_{family}_full"] = (self.full_stats(family), self.rules(family))
            stats[f"stats_{family}_filtered"] = (self.filtered_stats(family), self.rules(family))
        hits = materialize(outlier_hits(stats, shift_rows(self.shifts, STANDARD_RESIDUES)))
        found = {name: with_outliers(s, hits.where(F.col("product") == name).drop("product")) for name, (s, _) in stats.items()}
        return found | {"stats_nonstandard": self.nonstandard()}


def ordered(stats: DataFrame) -> DataFrame:
    """Published order: residue then atom, ascending, nulls last."""
    return stats.orderBy(F.asc_nulls_last("comp_id"), F.asc_nulls_last("atom_id"))


def export_statistics(st: ShiftStatistics, folder: str) -> DataFrame:
    """Write the published products as headed CSV files under ``folder``.

    Returns (file, rows).
    """
    published = st.published()
    return write_statistics_csv({name: published[product] for product, name in STATS_FILES}, folder)


def write_statistics_csv(products: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each (file name → statistics table) as one headed, sorted CSV file.

    Returns (file, rows) as read back from the written files.
    """
    report = []
    for file_name, df in products.items():
        path = f"{folder.rstrip('/')}/{file_name}"
        write_single_file(ordered(df), path, "csv", WRITE_OPTIONS)
        report.append((file_name, df.sparkSession.read.option("header", "true").csv(path).count()))
    spark = next(iter(products.values())).sparkSession
    return spark.createDataFrame(report, "file string, rows bigint")


def publish_statistics(st: ShiftStatistics, store: str) -> tuple[str, DataFrame]:
    """Publish the seven products as web tables in one new version of ``store``.

    Readers see either the complete new set or the previous one. Each table
    holds one row per residue-atom group, so it is stored as one sorted file.
    Returns (version folder, report of table and rows).
    """
    published, target = st.published(), TableStore(st.shifts.sparkSession, store)
    report = target.publish({table: ordered(published[product]).coalesce(1) for product, table in WEB_TABLES})
    return target.latest(), report


def export_published(spark, version: str, folder: str) -> DataFrame:
    """CSV files of a published statistics version, read from its stored tables."""
    table_of = dict(WEB_TABLES)
    return write_statistics_csv({name: spark.read.parquet(f"{version}/{table_of[product]}") for product, name in STATS_FILES}, folder)
