"""Release gating: what may be published or loaded.

Unreleased component ids and released entry ids are derived sets that grow
with the archive; they are materialised with a checked size and broadcast
only below the limit, otherwise joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.scalar import strip_ws
from shiftlake.operators.components import connected_components
from shiftlake.operators.joins import Sized, materialize, sized
from shiftlake.sources.files import MACRO, META


def unreleased_component_ids(chem_comp: DataFrame, strict: bool = False) -> DataFrame:
    """Ids with some row whose Release_status is set and not exactly 'REL'.

    With ``strict`` a null status also counts as unreleased.
    """
    status = F.col("Release_status")
    held = status != "REL"
    if strict:
        held = status.isNull() | held
    else:
        held = status.isNotNull() & held
    return chem_comp.where(held & F.col("ID").isNotNull()).select(F.col("ID").alias("_held")).distinct()


def _held(chem_comp: DataFrame, strict: bool = False) -> Sized:
    return sized(unreleased_component_ids(chem_comp, strict))


def released_components(chem_comp: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct component ids that may be published."""
    ids = chem_comp.where(F.col("ID").isNotNull()).select(F.col("ID").alias("comp_id")).distinct()
    held = _held(chem_comp, strict)
    return ids.join(held.side(), F.col("comp_id") == F.col("_held"), "left_anti")


def component_release(chem_comp: DataFrame, strict: bool = False) -> DataFrame:
    """Released component rows, entry id set from the component id, legacy column renamed."""
    held = _held(chem_comp, strict)
    kept = chem_comp.where(F.col("ID").isNotNull()).join(held.side(), F.col("ID") == F.col("_held"), "left_anti")
    out = kept.withColumn("Entry_ID", F.col("ID"))
    if "InCHi_code" in out.columns:
        out = out.withColumnRenamed("InCHi_code", "InChI_code")
    return out


def component_children_release(child: DataFrame, chem_comp: DataFrame, strict: bool = False) -> DataFrame:
    """Rows of a component child table (keyed by Comp_ID) whose component is released."""
    held = _held(chem_comp, strict)
    kept = child.where(F.col("Comp_ID").isNotNull()).join(held.side(), F.col("Comp_ID") == F.col("_held"), "left_anti")
    return kept.withColumn("Entry_ID", F.col("Comp_ID"))


def entity_release(entity: DataFrame, chem_comp: DataFrame, strict: bool = False) -> DataFrame:
    """Entities whose non-polymer component is released; entry id from that component."""
    held = _held(chem_comp, strict)
    kept = entity.join(held.side(), F.col("Nonpolymer_comp_ID") == F.col("_held"), "left_anti")
    return kept.withColumn("Entry_ID", F.col("Nonpolymer_comp_ID"))


def entity_children_release(child: DataFrame, entity: DataFrame, chem_comp: DataFrame, strict: bool = False) -> DataFrame:
    """Rows of an entity child table (keyed by Sf_ID) of released entities.

    Two hops: unreleased components select entities by their non-polymer
    component, whose saveframes are then dropped from the child table. The
    entry id is taken from the parent's component; a saveframe with two
    parents fails the job.
    """
    held = _held(chem_comp, strict)
    parents = entity.select(F.col("Sf_ID").alias("_sf"), F.col("Nonpolymer_comp_ID").alias("_comp"))
    dropped = sized(
        parents.join(held.side(), F.col("_comp") == F.col("_held"), "left_semi").select(F.col("_sf").alias("_gone")).distinct()
    )
    kept = child.join(dropped.side(), F.col("Sf_ID") == F.col("_gone"), "left_anti")
    unique = parents.groupBy("_sf").agg(F.count(F.lit(1)).alias("_n"), F.first("_comp").alias("_parent_comp"))
    joined = kept.join(unique, F.col("Sf_ID") == F.col("_sf"), "left")
    entry = F.when(F.col("_n") > 1, F.raise_error(F.lit("saveframe has two parent entities"))).otherwise(F.col("_parent_comp"))
    return joined.select(*[entry.alias(c) if c == "Entry_ID" else F.col(c) for c in child.columns])


# Child tables of the component database that are public, without their prefix.
COMPONENT_TABLES = ("Atom_nomenclature", "Characteristic", "Chem_struct_descriptor", "PDBX_chem_comp_feature")
CHEM_COMP_CHILDREN = (
    "SMILES", "angle", "atom", "bio_function", "bond", "citation", "common_name", "db_link", "descriptor",
    "identifier", "keyword", "systematic_name", "tor",
)
ENTITY_CHILDREN = (
    "atom_list", "biological_function", "bond", "chem_comp_deleted_atom", "chimera_segment", "citation",
    "common_name", "comp_index", "comp_index_alt", "db_link", "keyword", "poly_seq", "systematic_name",
)


def _child_kinds():
    """Whether ``table_name`` is a component's child table, and whether it is an entity's."""
    name = F.col("table_name")
    component = name.isin(*COMPONENT_TABLES, *[f"Chem_comp_{c}" for c in CHEM_COMP_CHILDREN])
    return component, name.isin(*[f"Entity_{c}" for c in ENTITY_CHILDREN])


def public_child_rows(child: DataFrame, chem_comp: DataFrame, entity: DataFrame) -> DataFrame:
    """Rows of all known child tables whose component or entity is released, with their entry id.

    Component rows need a component id, entity rows a saveframe id. A saveframe
    without an entity stays, without an entry id.
    """
    held = _held(chem_comp)
    of_component, of_entity = _child_kinds()
    components = child.where(of_component & F.col("Comp_ID").isNotNull())
    components = components.join(held.side(), F.col("Comp_ID") == F.col("_held"), "left_anti").withColumn("Entry_ID", F.col("Comp_ID"))
    parents = entity.select(F.col("Sf_ID").alias("_sf"), F.col("Nonpolymer_comp_ID").alias("_parent")).distinct()
    parents = sized(parents.join(held.side(), F.col("_parent") == F.col("_held"), "left"))
    joined = child.where(of_entity & F.col("Sf_ID").isNotNull()).join(parents.side(), F.col("Sf_ID") == F.col("_sf"), "left")
    entry = F.when(F.col("table_name") == "Entity_comp_index", F.col("Comp_ID")).otherwise(F.col("_parent"))
    entities = joined.where(F.col("_held").isNull()).withColumn("Entry_ID", entry).select(child.columns)
    return components.unionByName(entities)


def skipped_child_tables(child: DataFrame) -> DataFrame:
    """(table, rows) of the child tables that are not part of the public database."""
    of_component, of_entity = _child_kinds()
    return child.where(~of_component & ~of_entity).groupBy(F.col("table_name").alias("table")).agg(F.count("*").alias("rows"))


def related_entries(links: DataFrame, released: DataFrame) -> DataFrame:
    """(entry_id, group_id, entries) of released entries by shared (database, accession) codes.

    Codes are compared trimmed and in one case; null, blank, '?' and '.' are no codes.
    """
    ids = sized(released.select(F.col("entry_id").alias("_rel")).where("_rel is not null").distinct())
    codes = [F.upper(strip_ws(c)).alias(name) for c, name in (("Database_code", "_db"), ("Accession_code", "_code"))]
    rows = links.join(ids.side(), F.col("Entry_ID") == F.col("_rel"), "left_semi").select(F.col("Entry_ID").alias("entry_id"), *codes)
    rows = materialize(rows.where(~F.col("_db").isin("", "?", ".") & ~F.col("_code").isin("", "?", ".")).distinct())
    number = F.col("entry_id").cast("bigint")
    first = rows.groupBy("_db", "_code").agg(F.min(number).alias("b"))
    found = connected_components(rows.join(first, ["_db", "_code"]).select(number.alias("a"), "b"))
    entries = rows.select("entry_id", number.alias("node")).distinct().join(found, "node", "left")
    grouped = materialize(entries.select("entry_id", F.coalesce("component", "node").alias("group_id")))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("entries")), "group_id").select("entry_id", "group_id", "entries")


def release_gate(discovered: DataFrame, released: DataFrame) -> DataFrame:
    """Valid entry files that may be loaded: released macromolecule ids, all metabolomics."""
    valid = discovered.where(F.col("problem").isNull())
    ids = sized(released.select(F.col("entry_id").alias("_rel")).where(F.col("_rel").isNotNull()).distinct())
    macro = valid.where(F.col("archive") == MACRO).join(ids.side(), F.col("entry_id") == F.col("_rel"), "left_semi")
    meta = valid.where(F.col("archive") == META)
    return macro.unionByName(meta).select("path", "entry_id", "archive")


def release_reconciliation(discovered: DataFrame, released: DataFrame) -> DataFrame:
    """Macromolecule files that are not released, and released ids with no file."""
    files = (
        discovered.where(F.col("problem").isNull() & (F.col("archive") == MACRO)).select("entry_id").distinct()
    )
    ids = released.where(F.col("entry_id").isNotNull()).select("entry_id").distinct()
    not_released = files.join(ids, "entry_id", "left_anti").select("entry_id", F.lit("not released").alias("problem"))
    no_file = ids.join(files, "entry_id", "left_anti").select("entry_id", F.lit("no file").alias("problem"))
    return not_released.unionByName(no_file)


# DuckDB SQL stating what the release queries return (used by the tests).
_HELD_SQL = "SELECT DISTINCT ID FROM chem_comp WHERE Release_status IS NOT NULL AND Release_status <> 'REL' AND ID IS NOT NULL"

RELEASED_COMPONENTS_SQL = f"""
SELECT DISTINCT ID AS comp_id FROM chem_comp WHERE ID IS NOT NULL AND ID NOT IN ({_HELD_SQL})
"""

COMPONENT_RELEASE_SQL = f"""
SELECT Sf_ID, ID AS Entry_ID, ID, Name, Type, Formula, Aromatic, Release_status, InCHi_code AS InChI_code
FROM chem_comp WHERE ID IS NOT NULL AND ID NOT IN ({_HELD_SQL})
"""

COMPONENT_BOND_RELEASE_SQL = f"""
SELECT Sf_ID, Comp_ID AS Entry_ID, Comp_ID, ID, Atom_ID_1, Atom_ID_2, Value_order, Aromatic_flag
FROM chem_comp_bond WHERE Comp_ID IS NOT NULL AND Comp_ID NOT IN ({_HELD_SQL})
"""

ENTITY_RELEASE_SQL = f"""
SELECT Sf_ID, Nonpolymer_comp_ID AS Entry_ID, Name, Nonpolymer_comp_ID, Paramagnetic
FROM entity WHERE Nonpolymer_comp_ID IS NULL OR Nonpolymer_comp_ID NOT IN ({_HELD_SQL})
"""

ENTRY_FILE_DISCOVERY_SQL = r"""
WITH p AS (
  SELECT path, length,
         regexp_full_match(path, 'bmr(\d+)/bmr(\d+)_3\.str') AS is_macro,
         regexp_full_match(path, '(bms[et]\d+)/(bms[et]\d+)\.str') AS is_meta,
         regexp_extract(path, '^bmr(\d+)/', 1) AS macro_dir, regexp_extract(path, '/bmr(\d+)_3\.str$', 1) AS macro_file,
         regexp_extract(path, '^(bms[et]\d+)/', 1) AS meta_dir, regexp_extract(path, '/(bms[et]\d+)\.str$', 1) AS meta_file
  FROM entry_file WHERE NOT regexp_full_match(path, '[^/]+/clean/[^/]+\.fasta')
)
SELECT path,
       CASE WHEN is_macro AND macro_dir = macro_file THEN macro_dir
            WHEN is_meta AND meta_dir = meta_file THEN meta_dir END AS entry_id,
       CASE WHEN is_macro THEN 'macromolecules' WHEN is_meta THEN 'metabolomics' END AS archive,
       CASE WHEN NOT (is_macro OR is_meta) THEN 'bad name'
            WHEN (is_macro AND macro_dir <> macro_file) OR (is_meta AND meta_dir <> meta_file) THEN 'id mismatch'
            WHEN length = 0 THEN 'empty file' END AS problem
FROM p
"""

_RELEASED_SQL = "SELECT CAST(accession AS VARCHAR) AS entry_id FROM entrylog WHERE starts_with(status, 'rel') AND accession IS NOT NULL"

RELEASE_GATE_SQL = f"""
SELECT path, entry_id, archive FROM ({ENTRY_FILE_DISCOVERY_SQL}) d
WHERE problem IS NULL AND (archive = 'metabolomics' OR entry_id IN ({_RELEASED_SQL}))
"""

RELEASE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT DISTINCT entry_id FROM ({ENTRY_FILE_DISCOVERY_SQL}) d WHERE problem IS NULL AND archive = 'macromolecules'),
r AS (SELECT DISTINCT entry_id FROM ({_RELEASED_SQL}) x)
SELECT entry_id, 'not released' AS problem FROM f WHERE entry_id NOT IN (SELECT entry_id FROM r)
UNION ALL
SELECT entry_id, 'no file' FROM r WHERE entry_id NOT IN (SELECT entry_id FROM f)
"""

ENTRY_FILE_STREAM_INGEST_SQL = f"""
SELECT d.archive, d.problem, count(*) AS files, sum(f.length) AS bytes
FROM ({ENTRY_FILE_DISCOVERY_SQL}) d JOIN entry_file f USING (path)
GROUP BY d.archive, d.problem
"""
