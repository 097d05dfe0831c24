"""Refused configuration, kept versions, merges and version comparison."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from shiftlake.operators import release, versions
from shiftlake.plans import refresh
from shiftlake.sources import config, lookups
from shiftlake.streaming import stream
from tests.conftest import assert_same, duck


def _config(spark, content):
    return spark.createDataFrame([(config.SOFTWARE_ALIASES, content)], "path string, content string")


def test_unreadable_alias_map_fails(spark):
    with pytest.raises(Exception, match="(?i)malformed"):
        config.alias_rows(_config(spark, '{"A": ["x"'), config.SOFTWARE_ALIASES, "software").collect()


def test_merge_replaces_entries_that_came_without_shifts(spark):
    current = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "Entry_ID string, Val string")
    drop = spark.createDataFrame([("2", "new"), ("4", "added")], "Entry_ID string, Val string")
    entries = spark.createDataFrame([("1",), ("2",), ("2",), ("4",)], "entry_id string")
    got = {tuple(r) for r in refresh.entry_replace_merge(current, drop, entries).collect()}
    assert got == {("2", "new"), ("3", "c"), ("4", "added")}


def test_a_failed_lookup_table_keeps_its_version(spark, tmp_path):
    folder, store = tmp_path / "lookup", tmp_path / "store"
    folder.mkdir()
    (folder / "meta.c13peakcount.csv").write_text("id,accession,peakcount\n1,a,2\n1,b,3\n")
    load = lookups.LookupLoad(spark, f"file:{folder}")
    rows = {r.table: r.rows for r in lookups.lookup_tables_load(load, f"file:{store}").collect()}
    assert load.failed == {"meta.c13peakcount"} and rows["meta.c13peakcount"] == 0
    assert not (store / "meta.c13peakcount").exists() and (store / "web.termlist").exists()


def test_an_unreadable_stream_output_is_an_error(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.StringType())])
    assert stream.latest_complete(spark, f"file:{tmp_path}/none", schema).isEmpty()
    (tmp_path / "batch=0").mkdir()
    (tmp_path / "batch=0" / "part-0.parquet").write_bytes(b"broken")
    with pytest.raises(Exception):
        stream.latest_complete(spark, f"file:{tmp_path}", schema).collect()


def test_version_diff_matches_sql(spark, sf001):
    from shiftlake.sources.tables import read_table

    sql = versions.STATS_VERSION_DIFF_SQL.replace("stats_version", f"read_parquet('{sf001}/stats_version.parquet')")
    assert duck(sf001, sql)
    assert_same(versions.stats_version_diff(read_table(spark, sf001, "stats_version")), sf001, sql)


def test_related_entries_follow_shared_codes(spark):
    links = [("1", "pdb", " 1ABC\t"), ("2", "PDB", "1abc"), ("2", "UNP", "Q1"), ("3", "unp", "q1"), ("4", "PDB", "?"), ("5", "GB", "q1"), ("6", "UNP", "Q1")]
    table = spark.createDataFrame(links, "Entry_ID string, Database_code string, Accession_code string")
    released = spark.createDataFrame([(str(i),) for i in range(1, 6)], "entry_id string")
    got = {tuple(r) for r in release.related_entries(table, released).collect()}
    assert got == {("1", 1, 3), ("2", 1, 3), ("3", 1, 3), ("5", 5, 1)}


def test_child_rows_of_released_parents_stay(spark):
    child = spark.createDataFrame(
        [(1, "Chem_comp_atom", None, "A"), (2, "Chem_comp_atom", None, "H"), (3, "Chem_comp_atom", None, None), (4, "Entity_bond", 7, None),
         (5, "Entity_bond", 8, None), (6, "Entity_bond", 9, None), (7, "Entity_comp_index", 9, "X"), (8, "Other", 9, "A")],
        "row_id long, table_name string, Sf_ID long, Comp_ID string",
    ).selectExpr("*", "cast(null as string) as Entry_ID")
    components = spark.createDataFrame([("A", "REL"), ("H", "HOLD")], "ID string, Release_status string")
    entities = spark.createDataFrame([(7, "A"), (8, "H")], "Sf_ID long, Nonpolymer_comp_ID string")
    got = {r.row_id: r.Entry_ID for r in release.public_child_rows(child, components, entities).collect()}
    assert got == {1: "A", 4: "A", 6: None, 7: "X"}
    assert [tuple(r) for r in release.skipped_child_tables(child).collect()] == [("Other", 1)]
