"""Runnable jobs: each takes (spark, root) and returns a DataFrame.

``root`` is the folder that holds the archive's tables as
``<root>/<table>.parquet``. Jobs that write files put them in a fresh run
folder under the session's shared checkpoint folder and return a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.functions.constants import FAMILIES
from shiftlake.operators import audit, cleanup, ingest, release, screening, sequences, snapshot, tracking, versions
from shiftlake.operators.joins import materialize, sized
from shiftlake.sources import config, files
from shiftlake.operators.stats import shift_rows
from shiftlake.plans import refresh
from shiftlake.plans.statistics import ShiftStatistics, export_statistics
from shiftlake.sources.tables import ARCHIVE_TABLES, CENSUS_TABLES, Archive
from shiftlake.session import new_run_folder
from shiftlake.streaming import stream


def shift_statistics(spark: SparkSession, root: str) -> ShiftStatistics:
    a = Archive(spark, root)
    return ShiftStatistics(a.atom_chem_shift, a.chem_comp, a.chem_comp_bond, a.entity)


# -- statistics products -------------------------------------------------------
def stats_rna_full(spark: SparkSession, root: str) -> DataFrame:
    """Per RNA residue and atom: count, range, mean, deviation, outliers."""
    return shift_statistics(spark, root).full("rna")


def stats_rna_filtered(spark: SparkSession, root: str) -> DataFrame:
    """RNA statistics without ligand, paramagnetic and 8σ-outlier entries."""
    return shift_statistics(spark, root).filtered("rna")


def stats_dna_full(spark: SparkSession, root: str) -> DataFrame:
    """DNA statistics over all entries, thymine methyl collapsed."""
    return shift_statistics(spark, root).full("dna")


def stats_dna_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Screened DNA statistics, methyl collapsed."""
    return shift_statistics(spark, root).filtered("dna")


def stats_aa_full(spark: SparkSession, root: str) -> DataFrame:
    """Amino-acid statistics over all entries, pseudo-atoms collapsed."""
    return shift_statistics(spark, root).full("aa")


def stats_aa_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: screened amino-acid statistics, pseudo-atoms collapsed."""
    return shift_statistics(spark, root).filtered("aa")


def stats_nonstandard(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every residue outside the standard families."""
    return shift_statistics(spark, root).nonstandard()


def stats_dna_validator(spark: SparkSession, root: str) -> DataFrame:
    """Screened DNA statistics without collapsing or outlier counts."""
    return shift_statistics(spark, root).validator("dna")


def stats_aa_validator(spark: SparkSession, root: str) -> DataFrame:
    """Screened amino-acid statistics without collapsing or outlier counts."""
    return shift_statistics(spark, root).validator("aa")


def stats_entry_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per family, published group and entry: values added, share, outliers, kept."""
    return shift_statistics(spark, root).entry_contributions()


def screening_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per family and published group: values removed by the screens and the shift of mean and deviation."""
    return shift_statistics(spark, root).screening_impact()


# -- screens --------------------------------------------------------------------
def aromatic_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries declaring an aromatic ligand component."""
    a = Archive(spark, root)
    return screening.aromatic_entries(a.chem_comp, a.chem_comp_bond)


def global_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Entries excluded from every filtered statistic."""
    a = Archive(spark, root)
    return screening.global_exclusions(a.chem_comp, a.chem_comp_bond, a.entity)


def range_rule_screen(spark: SparkSession, root: str) -> DataFrame:
    """Entries with an amino-acid shift outside a physical range."""
    a = Archive(spark, root)
    return screening.range_rule_screen(shift_rows(a.atom_chem_shift, FAMILIES["aa"]))


def sigma_screen(spark: SparkSession, root: str) -> DataFrame:
    """(family, entry_id) of entries beyond 8σ of a group, for all families."""
    return shift_statistics(spark, root).sigma_excluded_by_family()


def family_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """(family, entry_id): the complete exclusion list of each family."""
    return shift_statistics(spark, root).exclusions_by_family()


# -- deposition tracking --------------------------------------------------------
def released_ids(spark: SparkSession, root: str) -> DataFrame:
    """Accession numbers of released entries."""
    return tracking.released_ids(Archive(spark, root).entrylog)


def deposition_ids(spark: SparkSession, root: str) -> DataFrame:
    """The deposition-to-accession table."""
    return tracking.deposition_ids(Archive(spark, root).entrylog)


def withdrawn_ids(spark: SparkSession, root: str) -> DataFrame:
    """Obsolete and withdrawn entries with their leaving date."""
    return tracking.withdrawn_ids(Archive(spark, root).entrylog)


def queue_on_hold(spark: SparkSession, root: str) -> DataFrame:
    """Held depositions with an initial-deposit event."""
    a = Archive(spark, root)
    return tracking.queue_on_hold(a.entrylog, a.logtable)


def queue_in_process(spark: SparkSession, root: str) -> DataFrame:
    """Depositions still being processed."""
    a = Archive(spark, root)
    return tracking.queue_in_process(a.entrylog, a.logtable)


def queue_last_returned(spark: SparkSession, root: str) -> DataFrame:
    """Returned depositions with their latest return date."""
    a = Archive(spark, root)
    return tracking.queue_last_returned(a.entrylog, a.logtable)


def processing_queue(spark: SparkSession, root: str) -> DataFrame:
    """The unlabelled processing queue."""
    a = Archive(spark, root)
    return tracking.processing_queue(a.entrylog, a.logtable)


def queue_report(spark: SparkSession, root: str) -> DataFrame:
    """The public processing-queue table."""
    a = Archive(spark, root)
    return tracking.queue_report(a.entrylog, a.logtable)


def deposition_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per deposition: first deposit, first release on or after it, and the days between."""
    a = Archive(spark, root)
    return tracking.deposition_turnaround(a.entrylog, a.logtable)


def deposition_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Depositions in each tracking status at the end of every month."""
    return tracking.deposition_backlog(Archive(spark, root).logtable)


def pdb_links(spark: SparkSession, root: str) -> DataFrame:
    """Released entries paired with their structure-database codes."""
    return tracking.pdb_links(Archive(spark, root).entrylog)


# -- cleanup --------------------------------------------------------------------
def alias_map_load(spark: SparkSession, root: str) -> DataFrame:
    """The software, task and vendor maps as flat alias rows."""
    return config.alias_map_load(Archive(spark, root).config_file)


def software_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Software names replaced by their canonical spelling."""
    a = Archive(spark, root)
    aliases = config.alias_rows(a.config_file, config.SOFTWARE_ALIASES, "software")
    return cleanup.canonical_names(a.software, "Name", aliases)


def task_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Free-text software tasks reduced to the canonical task categories."""
    a = Archive(spark, root)
    aliases = config.alias_rows(a.config_file, config.TASK_ALIASES, "task")
    return cleanup.canonical_names(a.task, "Task", aliases)


def vendor_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Vendor names set from the software-to-vendor map, then pattern-fixed."""
    a = Archive(spark, root)
    return cleanup.vendor_names(a.vendor, a.software, config.vendor_rows(a.config_file))


def entry_type_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing entry types filled from the accession-number ranges."""
    return cleanup.entry_type_fill(Archive(spark, root).entry)


def entity_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Readable entity names and unwrapped sequences."""
    return cleanup.entity_name_cleanup(Archive(spark, root).entity)


def software_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Entries and saveframes per canonical software package."""
    return cleanup.software_usage(software_name_cleanup(spark, root))


# -- release gating ---------------------------------------------------------------
def released_components(spark: SparkSession, root: str) -> DataFrame:
    """Component ids that may be published."""
    return release.released_components(Archive(spark, root).chem_comp)


def component_release(spark: SparkSession, root: str) -> DataFrame:
    """Public copy of the component dictionary."""
    return release.component_release(Archive(spark, root).chem_comp)


def component_bond_release(spark: SparkSession, root: str) -> DataFrame:
    """Public copy of component bonds."""
    a = Archive(spark, root)
    return release.component_children_release(a.chem_comp_bond, a.chem_comp)


def entity_release(spark: SparkSession, root: str) -> DataFrame:
    """Public entity rows of released non-polymer components."""
    a = Archive(spark, root)
    return release.entity_release(a.entity, a.chem_comp).select(
        "Sf_ID", "Entry_ID", "Name", "Nonpolymer_comp_ID", "Paramagnetic"
    )


def entry_file_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Entry files of the archive drop with their id, archive and naming problem."""
    return files.classify_paths(Archive(spark, root).entry_file)


def release_gate(spark: SparkSession, root: str) -> DataFrame:
    """Entry files that may be loaded."""
    a = Archive(spark, root)
    return release.release_gate(files.classify_paths(a.entry_file), tracking.released_ids(a.entrylog))


def release_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Files that are not released and released ids without a file."""
    a = Archive(spark, root)
    return release.release_reconciliation(files.classify_paths(a.entry_file), tracking.released_ids(a.entrylog))


# -- audits and profiles ----------------------------------------------------------
def shift_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per entry: missing, padded and malformed shift values."""
    return audit.shift_value_audit(Archive(spark, root).atom_chem_shift)


def duplicate_shift_rows(spark: SparkSession, root: str) -> DataFrame:
    """Shift rows that occur more than once."""
    return audit.duplicate_shift_rows(Archive(spark, root).atom_chem_shift)


def entry_shift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per entry: rows by residue family and whether each family's screens exclude it."""
    return audit.entry_shift_summary(Archive(spark, root).atom_chem_shift, family_exclusions(spark, root))


def hot_entry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per entry: rows, share of the table and rank by size."""
    return audit.hot_entry_profile(Archive(spark, root).atom_chem_shift)


def approx_shift_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile shifts per residue and atom."""
    return audit.approx_shift_quantiles(Archive(spark, root).atom_chem_shift)


def approx_entries_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of entries contributing to each residue-atom group."""
    return audit.approx_entries_per_group(Archive(spark, root).atom_chem_shift)


def iterative_sigma_screen(spark: SparkSession, root: str) -> DataFrame:
    """Amino-acid statistics after repeating the 8σ entry screen to a fixed point."""
    stats, rounds = audit.iterative_sigma_screen(Archive(spark, root).atom_chem_shift)
    return stats.withColumn("rounds", F.lit(rounds).cast("int"))


def entry_reference_offset(spark: SparkSession, root: str) -> DataFrame:
    """Per entry: median carbon-shift deviation from the archive means."""
    return audit.entry_reference_offset(Archive(spark, root).atom_chem_shift)


# -- sequences --------------------------------------------------------------------
def fasta_scan(spark: SparkSession, root: str) -> DataFrame:
    """Sequence records of the per-entry FASTA files."""
    return sequences.fasta_scan(Archive(spark, root).entry_file)


def sequence_length_filter(spark: SparkSession, root: str) -> DataFrame:
    """Sequence records long enough to be informative."""
    return sequences.sequence_length_filter(fasta_scan(spark, root))


def sequence_libraries(spark: SparkSession, root: str) -> DataFrame:
    """Write the protein, DNA and RNA libraries; report the written records."""
    records = sized(sequence_length_filter(spark, root)).df
    return sequences.write_libraries(records, new_run_folder(spark, "sequence_libraries"))


# -- tables, exports and snapshots -------------------------------------------------
def stats_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven published statistics tables as CSV files; report their rows."""
    return export_statistics(shift_statistics(spark, root), new_run_folder(spark, "stats_export"))


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column order of every archive and tracking table."""
    a = Archive(spark, root)
    return snapshot.table_census(spark, {name: a.table(name) for name in CENSUS_TABLES})


def surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids for entity rows ordered by entry and saveframe."""
    entity = Archive(spark, root).entity.select("Sf_ID", "Entry_ID")
    order = [F.asc_nulls_last("Entry_ID"), F.asc_nulls_last("Sf_ID")]
    return snapshot.surrogate_ids(entity, order, "seq").select("Sf_ID", "seq")


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the software table as CSV (nothing when empty); report the rows."""
    rows = snapshot.csv_export(Archive(spark, root).software, f"{new_run_folder(spark, 'csv_export')}/software.csv")
    return spark.createDataFrame([(rows,)], "rows bigint")


def _archive_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    a = Archive(spark, root)
    return {name: a.table(name) for name in ARCHIVE_TABLES}


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Export every archive table plus a manifest to a new snapshot version."""
    _folder, report = snapshot.snapshot_export(spark, _archive_tables(spark, root), new_run_folder(spark, "snapshot"))
    return report


def snapshot_restore(spark: SparkSession, root: str) -> DataFrame:
    """Export the archive, then restore the snapshot into a new table store version."""
    tables = {name: Archive(spark, root).table(name) for name in ("atom_chem_shift", "entry", "software")}
    folder, _report = snapshot.snapshot_export(spark, tables, new_run_folder(spark, "snapshot"))
    return snapshot.snapshot_restore(spark, folder, new_run_folder(spark, "restored"))


def table_reload(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored table's rows with the rows of a CSV export of it."""
    software = Archive(spark, root).software
    path = f"{new_run_folder(spark, 'table_reload')}/software.csv"
    snapshot.csv_export(software, path)
    rows = snapshot.table_reload(spark, path, software.schema, new_run_folder(spark, "tables"), "software")
    return spark.createDataFrame([(rows,)], "rows bigint")


# -- entry-file ingest ----------------------------------------------------------------
def gated_files(spark: SparkSession, root: str) -> DataFrame:
    """Entry files that may be loaded (released macromolecules, all metabolomics)."""
    a = Archive(spark, root)
    return release.release_gate(files.classify_paths(a.entry_file), tracking.released_ids(a.entrylog))


def parsed_entry_files(spark: SparkSession, root: str) -> DataFrame:
    """Parsed long table of the gated files, materialised once (parsing runs Python)."""
    contents = Archive(spark, root).entry_file.select("path", "content")
    return materialize(ingest.parse_files(gated_files(spark, root), contents))


def star_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Released entry files as one long table of tag values; malformed files give no rows."""
    parsed = parsed_entry_files(spark, root)
    broken = parsed.where(F.col("error").isNotNull()).select("path", F.lit(None).cast("string").alias("entry_id"))
    return ingest.accepted_values(parsed, broken.withColumn("reason", F.lit("syntax")))


def private_table_purge(spark: SparkSession, root: str) -> DataFrame:
    """Values per entry and category after the private categories are removed."""
    return ingest.values_per_category(ingest.purge_private(star_ingest(spark, root)))


def component_children_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish one table per known child table of the component database; return their rows."""
    a = Archive(spark, root)
    rows = release.public_child_rows(a.component_child, a.chem_comp, a.entity)
    return materialize(rows, partition_by=("table_name",)).select(rows.columns)


def related_entries(spark: SparkSession, root: str) -> DataFrame:
    """Groups of released entries tied by shared codes of other databases."""
    a = Archive(spark, root)
    return release.related_entries(a.db_link, tracking.released_ids(a.entrylog))


def stats_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the latest published statistics change against the version before."""
    return versions.stats_version_diff(Archive(spark, root).stats_version)


# -- pipelines ------------------------------------------------------------------------
def archive_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Every cleanup applied and published as one new version of the tables."""
    return refresh.archive_cleanup(spark, root, new_run_folder(spark, "cleaned"))


# -- streaming ------------------------------------------------------------------------
def streaming_shift_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running residue-atom shift statistics over the shift table read as a stream."""
    return stream.streaming_shift_stats(spark, root)


def entry_file_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Arriving entry files counted by archive and naming problem."""
    return stream.entry_file_stream_ingest(spark, root)


def status_history_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest tracking status per deposition from the status-history stream."""
    return stream.status_history_latest(spark, root)
