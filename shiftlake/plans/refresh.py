"""End-to-end pipelines: archive load, cleanup, snapshot, entry replacement and the full refresh.

Every stage publishes its tables as one new version of a table store and the
next one reads the latest complete version from there, so a stage that fails
part-way changes nothing for those after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlake.functions.scalar import blank, shift_value
from shiftlake.operators import cleanup, ingest, release, snapshot, tracking
from shiftlake.operators.joins import materialize, sized
from shiftlake.operators.store import IdSequence, TableStore
from shiftlake.sources import config, files
from shiftlake.sources.tables import Archive


def cleaned_tables(tables: dict[str, DataFrame], config_file: DataFrame, vendors_by_clean_name: bool = False) -> dict[str, DataFrame]:
    """``tables`` with every cleanup applied to those that it concerns, whatever the case of their names.

    In order: software and task names, vendors, entry types, readable names and
    sequences. Vendors are found by the software names as they are in ``tables``,
    or with ``vendors_by_clean_name`` by the cleaned ones.
    """
    named = {name.lower(): name for name in tables}
    done = dict(tables)

    def clean(name: str, rule) -> None:
        if name in named:
            done[named[name]] = rule(done[named[name]])

    software = tables.get(named.get("software"))
    clean("software", lambda t: cleanup.canonical_names(t, "Name", config.alias_rows(config_file, config.SOFTWARE_ALIASES, "software")))
    clean("task", lambda t: cleanup.canonical_names(t, "Task", config.alias_rows(config_file, config.TASK_ALIASES, "task")))
    if software is not None:
        programs = done[named["software"]] if vendors_by_clean_name else software
        clean("vendor", lambda t: cleanup.vendor_names(t, programs, config.vendor_rows(config_file)))
    clean("entry", cleanup.entry_type_fill)
    clean("entity", cleanup.entity_name_cleanup)
    for name in ("assembly", "chem_comp"):
        clean(name, lambda t: cleanup.readable_names(t, "Name"))
    return done


CLEANED = ("software", "task", "vendor", "entry", "entity", "chem_comp")


def archive_cleanup(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Apply all cleanups to the tables below ``root`` and publish them as one new version."""
    a = Archive(spark, root)
    return TableStore(spark, store).publish(cleaned_tables({name: a.table(name) for name in CLEANED}, a.config_file))


def archive_load(
    spark: SparkSession, entry_files: DataFrame, entrylog: DataFrame, dictionary: DataFrame, store: str,
    archives=(files.MACRO, files.META), first_frame: int = 1,
) -> DataFrame:
    """Discover, gate, parse, quarantine and publish one drop; return (table, rows) of the new version.

    Every dictionary table of every archive is published as ``<archive>.<table>``, as text for
    macromolecules and typed for metabolomics, with the columns ``Entry_ID`` and ``Sf_ID`` that
    link its records. Saveframe ids continue from the load before, or from ``first_frame``. Table
    ``files`` lists the files with the reason why one was left out, null for those loaded.
    Private tables are published empty.
    """
    gated = release.release_gate(files.classify_paths(entry_files), tracking.released_ids(entrylog))
    gated = materialize(gated.where(F.col("archive").isin(list(archives))))
    contents = entry_files.select("path", "content")
    parsed = materialize(ingest.parse_files(gated, contents))
    rejected = sized(ingest.quarantine(gated, contents, parsed, dictionary))
    # Private records go before the first write of what is published. Values are written once, by
    # category, so that each table reads its own.
    accepted = ingest.purge_private(parsed.where("error is null")).drop("error")
    values = materialize(accepted.join(rejected.df.select("path"), "path", "left_anti"), partition_by=("archive", "category"))
    frames = values.select("path", "frame_index").distinct()
    ids = IdSequence(spark, f"{store}/ids/Sf_ID", first_frame).number(frames, ["path", "frame_index"], "Sf_ID")
    tables = {"files": gated.join(rejected.df.select("path", "reason"), "path", "left")}
    for archive in archives:
        part = values.where(F.col("archive") == archive)
        found = ingest.dictionary_tables(part, dictionary, archive in ingest.TYPED_ARCHIVES, ids, linked=True)
        tables |= {f"{archive}.{name}": df for name, df in ingest.private_tables_emptied(found).items()}
    return TableStore(spark, store).publish(tables)


def loaded_tables(spark: SparkSession, store: str, archive: str = files.MACRO) -> dict[str, DataFrame]:
    """The tables of one archive as last loaded into ``store``, by their dictionary names."""
    prefix = f"{archive}."
    return {name.removeprefix(prefix): df for name, df in TableStore(spark, store).tables().items() if name.startswith(prefix)}


def snapshot_values(spark: SparkSession, folder: str) -> DataFrame:
    """(entry_id, category, tag, value, records) of every value in an exported snapshot.

    ``records`` counts a table's records that hold the value. Nulls and the linking columns are left out.
    """
    parts = []
    for t, df in snapshot.read_snapshot(spark, folder):
        tags = [c for c in df.columns if c not in ("Entry_ID", "Sf_ID", ingest.FRAME_TAG)]
        if tags and t["rows"]:
            pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("tag"), F.col(f"`{c}`").cast("string").alias("value")) for c in tags]))
            parts.append(df.select(F.col("Entry_ID").alias("entry_id"), F.lit(t["table"]).alias("category"), pairs.alias("p")).select("entry_id", "category", "p.*"))
    none = spark.createDataFrame([], "entry_id string, category string, tag string, value string")
    held = reduce(DataFrame.unionAll, parts, none).where("value is not null")
    return held.groupBy("entry_id", "category", "tag", "value").agg(F.count("*").alias("records"))


def macromolecule_snapshot(
    spark: SparkSession, entry_files: DataFrame, entrylog: DataFrame, config_file: DataFrame, dictionary: DataFrame, out: str,
) -> str:
    """Load the released macromolecule files, clean their tables and export them; return the snapshot's folder.

    ``<out>/loaded`` keeps the tables as loaded and the list of files with the reasons for those
    left out, ``<out>/cleaned`` the cleaned tables, published all or none, ``<out>/snapshot`` the
    export. None of them holds a private record.
    """
    archive_load(spark, entry_files, entrylog, dictionary, f"{out}/loaded", archives=(files.MACRO,))
    cleaned = cleaned_tables(loaded_tables(spark, f"{out}/loaded"), config_file, vendors_by_clean_name=True)
    store = TableStore(spark, f"{out}/cleaned")
    store.publish(cleaned)
    folder, _report = snapshot.snapshot_export(spark, store.tables(), f"{out}/snapshot")
    return folder


def entry_replace_merge(current: DataFrame, new_rows: DataFrame, entries: DataFrame, key: str = "Entry_ID") -> DataFrame:
    """Merge a drop into a loaded table whose rows belong to the entry in column ``key``.

    ``entries`` (entry_id) are those of the drop's accepted files. Every row of
    theirs is replaced by the drop's rows, also where the drop has none; other
    entries are kept: an anti join on the ids (checked size, broadcast when small) plus a union, so
    the large loaded table is never shuffled by the hot entry. Columns that the drop lacks are null.
    """
    incoming = sized(entries.select(F.col("entry_id").alias("_e")).distinct())
    kept = current.join(incoming.side(), F.col(key) == F.col("_e"), "left_anti")
    types = {f.name: f.dataType for f in current.schema.fields}
    found = [F.col(f"`{c}`") if c in new_rows.columns else F.lit(None) for c in current.columns]
    return kept.unionByName(new_rows.select(*[x.cast(types[c]).alias(c) for c, x in zip(current.columns, found)]))


def loaded_shifts(shifts: DataFrame) -> DataFrame:
    """Loaded shift records with ``Assigned_chem_shift_list_ID``, the place of their list among the entry's."""
    lists = shifts.select("Entry_ID", "Sf_ID").distinct()
    place = F.row_number().over(Window.partitionBy("Entry_ID").orderBy("Sf_ID")).cast("string")
    return shifts.join(lists.withColumn("Assigned_chem_shift_list_ID", place), ["Entry_ID", "Sf_ID"])


# Archive tables that take the records of a drop, with the column that names the entry.
MERGED = {"atom_chem_shift": "Entry_ID", "entry": "ID", "software": "Entry_ID", "vendor": "Entry_ID", "task": "Entry_ID"}


def merged_archive(spark: SparkSession, current: dict[str, DataFrame], store: str, config_file: DataFrame) -> dict[str, DataFrame]:
    """The archive's ``current`` tables with the drop last loaded into ``store`` merged in, all of them cleaned."""
    loaded = cleaned_tables(loaded_tables(spark, store), config_file, vendors_by_clean_name=True)
    loaded = {name.lower(): df for name, df in loaded.items()}
    loaded["atom_chem_shift"] = loaded_shifts(loaded["atom_chem_shift"])
    entries = TableStore(spark, store).read("files").where((F.col("archive") == files.MACRO) & F.col("reason").isNull())
    tables = cleaned_tables(current, config_file)
    return tables | {name: entry_replace_merge(tables[name], loaded[name], entries, key) for name, key in MERGED.items() if name in loaded}


STAGES = ("dictionary", "components", "archives", "web", "statistics", "export")
ARCHIVE = ("atom_chem_shift", "entry", "chem_comp", "chem_comp_bond", "entity", "software", "vendor", "task")


def archive_refresh(spark: SparkSession, root: str, config_folder: str, out: str, stages=STAGES, entry_files: DataFrame | None = None) -> DataFrame:
    """Run the selected refresh stages in order and report (stage, table, rows).

    ``root`` holds the archive and tracking tables, ``config_folder`` the
    configuration files (``dict/dict.columns.csv``, ``lookup/*.csv``; alias
    maps are read from the config table), ``entry_files`` the drop (by default
    the table of that name). Every stage publishes a new version in its own
    store under ``out``. ``archives`` merges the drop into the archive's tables;
    statistics and export use the merged tables, and components the released
    ones, as last published, or those below ``root`` where none ever were.
    """
    from shiftlake.plans.statistics import ShiftStatistics, export_published, publish_statistics
    from shiftlake.sources.lookups import LookupLoad, lookup_tables_load

    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    a = Archive(spark, root)
    stores = {name: TableStore(spark, f"{out}/{name}") for name in ("dictionary", "components", "archive", "web")}
    report: list[tuple] = []

    def add(stage: str, df: DataFrame) -> None:
        report.extend((stage, r[0], r[1]) for r in df.select(df.columns[0], "rows").collect())

    def latest(store: str, otherwise) -> dict[str, DataFrame]:
        try:
            return stores[store].tables()
        except FileNotFoundError:
            return otherwise()

    def dictionary() -> DataFrame:
        return ingest.load_dictionary(spark, f"{config_folder}/dict/dict.columns.csv")

    def components() -> dict[str, DataFrame]:
        clean = cleaned_tables({"chem_comp": a.chem_comp, "entity": a.entity}, a.config_file)
        return {
            "chem_comp": release.component_release(clean["chem_comp"]),
            "chem_comp_bond": release.component_children_release(a.chem_comp_bond, a.chem_comp),
            "entity": release.entity_release(clean["entity"], a.chem_comp),
        }

    def archive() -> dict[str, DataFrame]:
        return latest("archive", lambda: {name: a.table(name) for name in ARCHIVE})

    if "dictionary" in stages:
        add("dictionary", stores["dictionary"].publish({"dict.columns": dictionary()}))
    if "components" in stages:
        children = {"component_child": release.public_child_rows(a.component_child, a.chem_comp, a.entity)}
        columns, public = latest("dictionary", lambda: {"dict.columns": dictionary()})["dict.columns"], {}
        for name, df in (components() | children).items():
            # The dictionary writes table names with a capital: Chem_comp.
            public[name], rejected = ingest.typed_table(df, columns, name[0].upper() + name[1:])
            report.extend(("components rejected", f"{name}.{r.column}", r.rejected) for r in rejected.collect())
        add("components", stores["components"].publish(public))
        add("components skipped", release.skipped_child_tables(a.component_child))
    if "archives" in stages:
        columns = latest("dictionary", lambda: {"dict.columns": dictionary()})["dict.columns"]
        # Saveframes of the drop are numbered after those of the tables that it joins.
        frames = [a.table(name).agg(F.max("Sf_ID").alias("last")) for name in ("software", "vendor", "task", "chem_comp", "entity")]
        last = reduce(DataFrame.unionAll, frames).agg(F.max("last")).first()[0] or 0
        drop = a.entry_file if entry_files is None else entry_files
        add("archives", archive_load(spark, drop, a.entrylog, columns, f"{out}/loaded", first_frame=last + 1))
        current = {name: a.table(name) for name in ARCHIVE}
        add("archives merged", stores["archive"].publish(merged_archive(spark, current, f"{out}/loaded", a.config_file)))
    if "web" in stages:
        web = {
            "web.procque": tracking.queue_report(a.entrylog, a.logtable),
            "web.dep2accno": tracking.deposition_ids(a.entrylog),
            "web.pdb_link": tracking.pdb_links(a.entrylog),
        }
        add("web", stores["web"].publish(web))
        lookups = LookupLoad(spark, f"{config_folder}/lookup")
        add("web", lookup_tables_load(lookups, f"{out}/lookups"))
        report.extend(("web failed", table, 0) for table in sorted(lookups.failed))
    if "statistics" in stages:
        tables = archive()
        value = F.col("Val")
        unparsed = tables["atom_chem_shift"].where(~blank(value) & shift_value(value).isNull()).count()
        report.append(("statistics", "values that are no numbers", unparsed))
        st = ShiftStatistics(*[tables[name] for name in ("atom_chem_shift", "chem_comp", "chem_comp_bond", "entity")])
        version, published = publish_statistics(st, f"{out}/web_statistics")
        add("statistics", published)
        add("statistics", export_published(spark, version, f"{out}/statistics"))
    if "export" in stages:
        # Of the components and molecules only what is released.
        public = latest("components", components)
        tables = archive() | {name: public[name] for name in ("chem_comp", "chem_comp_bond", "entity")}
        _folder, rep = snapshot.snapshot_export(spark, tables, f"{out}/snapshot")
        add("export", rep)
    return spark.createDataFrame(report, "stage string, table string, rows bigint")
