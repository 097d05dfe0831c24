"""Audit and profile queries: exact ones against DuckDB SQL, approximate and
iterative ones against brute-force computations of the same definition."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftlake.operators import audit
from shiftlake.plans import jobs, statistics_sql
from tests.conftest import assert_same, rows_of

CASES = [
    (jobs.shift_value_audit, audit.SHIFT_VALUE_AUDIT_SQL),
    (jobs.duplicate_shift_rows, audit.DUPLICATE_SHIFT_ROWS_SQL),
    (jobs.hot_entry_profile, audit.HOT_ENTRY_PROFILE_SQL),
    (jobs.entry_reference_offset, audit.ENTRY_REFERENCE_OFFSET_SQL),
    (jobs.entry_shift_summary, statistics_sql.ENTRY_SHIFT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_rows_match_sql(spark, data_root, job, query):
    root = f"{data_root}/odd"
    assert_same(job(spark, root), root, query)


def _shift_values(root):
    return duckdb.sql(
        f"SELECT Entry_ID, Comp_ID, Atom_ID, CAST(TRY_CAST(trim(Val) AS DECIMAL(18,6)) AS DOUBLE) AS x "
        f"FROM '{root}/atom_chem_shift.parquet'"
    ).df()


def test_quantile_ranks_within_one_percent(spark, sf001):
    got = {(r.comp_id, r.atom_id): r for r in jobs.approx_shift_quantiles(spark, sf001).collect()}
    df = _shift_values(sf001).dropna(subset=["Comp_ID", "x"])
    groups = df.groupby(["Comp_ID", "Atom_ID"])["x"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        values = sorted(values)
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{key} {q}: {v} is not a group value"
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_entries_within_two_percent(spark, sf001):
    got = {(r.comp_id, r.atom_id): (r.rows, r.entries) for r in jobs.approx_entries_per_group(spark, sf001).collect()}
    df = duckdb.sql(
        f"SELECT Comp_ID, Atom_ID, count(*) AS rows, count(DISTINCT Entry_ID) AS entries "
        f"FROM '{sf001}/atom_chem_shift.parquet' WHERE Comp_ID IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(df)
    for comp, atom, rows, entries in df:
        g_rows, g_entries = got[(comp, atom)]
        assert g_rows == rows
        assert abs(g_entries - entries) <= max(1, 0.02 * entries)


def _iterate_brute_force(df: pd.DataFrame):
    """The iterative screen written directly in pandas on the driver (test-sized data)."""
    from decimal import ROUND_HALF_UP, Decimal

    def r3(v):
        return None if v is None or pd.isna(v) else Decimal(str(v)).quantize(Decimal("0.001"), ROUND_HALF_UP)

    removed = set()
    rounds = 0
    while True:
        kept = df[~df.Entry_ID.isin(removed)]
        vals = kept.dropna(subset=["x"])
        g = vals.groupby(["Comp_ID", "Atom_ID"])["x"]
        exact = vals.assign(d=vals.x.map(lambda v: Decimal(str(v)))).groupby(["Comp_ID", "Atom_ID"])["d"]
        stats = pd.DataFrame({"mean": exact.sum() / exact.count(), "sd": g.std(ddof=1)}).reset_index()
        stats["avg"] = stats["mean"].map(r3)
        stats["std"] = stats["sd"].map(r3)
        m = vals.merge(stats, on=["Comp_ID", "Atom_ID"])
        m = m[m["std"].notna()]
        lo = m["avg"].astype(float) - 8 * m["std"].astype(float)
        hi = m["avg"].astype(float) + 8 * m["std"].astype(float)
        new = set(m[(m.x < lo) | (m.x > hi)].Entry_ID) - removed
        if not new:
            return stats, rounds
        removed |= new
        rounds += 1


def test_iterative_screen_matches_brute_force(spark, sf001):
    from shiftlake.functions.constants import AMINO_ACIDS

    df = _shift_values(sf001)
    df = df[df.Comp_ID.isin(AMINO_ACIDS)]
    stats, rounds = _iterate_brute_force(df)
    got = jobs.iterative_sigma_screen(spark, sf001).collect()
    assert {r.rounds for r in got} == {rounds}
    assert rounds >= 1
    want = {(r.Comp_ID, r.Atom_ID): (r.avg, r.std) for r in stats.itertuples()}
    assert {(r.comp_id, r.atom_id) for r in got} == set(want)
    for r in got:
        avg, std = want[(r.comp_id, r.atom_id)]
        assert r.avg == avg and r.std == std


def test_median_offsets_odd_and_even(spark):
    shifts = spark.createDataFrame(
        [
            ("1", "ALA", "CA", "C", "50"), ("1", "ALA", "CA", "C", "54"), ("1", "GLY", "CA", "C", "44"),
            ("2", "ALA", "CA", "C", "51"), ("2", "ALA", "CA", "C", "52"), ("2", "ALA", "CA", "C", "53"),
            ("2", "GLY", "CA", "C", " 46.0"), ("3", "ALA", "CA", "C", None), ("3", "ALA", "CA", "H", "1"),
        ],
        "Entry_ID string, Comp_ID string, Atom_ID string, Atom_type string, Val string",
    )
    got = {r.entry_id: (r.n, r.offset) for r in audit.entry_reference_offset(shifts).collect()}
    # ALA CA mean is 52 and GLY CA mean is 45, so entry 1 deviates by -2, 2, -1
    # (median -1) and entry 2 by -1, 0, 1, 1 (median 0.5).
    assert got == {"1": (3, -1.0), "2": (4, 0.5)}


def test_broadcast_check_measures_values_as_well_as_rows(spark, monkeypatch):
    from shiftlake.operators import joins

    few = spark.createDataFrame([(1, "x" * 500, ["y" * 500] * 4)] * 10, "id int, text string, texts array<string>")
    assert joins.sized(few).small and not joins.sized(few, limit=9).small
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 25_000)
    assert joins.sized(few.drop("texts")).small and not joins.sized(few).small


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_partials_equal_direct_statistics(spark, data_root, folder):
    from shiftlake.operators.stats import group_stats, merged_stats, partial_stats, shift_rows
    from shiftlake.sources.tables import Archive

    rows = shift_rows(Archive(spark, f"{data_root}/{folder}").atom_chem_shift).where(F.col("comp_id").isNotNull())
    merged = merged_stats(partial_stats(rows))
    assert rows_of(merged.collect()) == rows_of(group_stats(rows).collect())


def test_duplicates_are_exact_when_distinct_rows_share_a_hash(spark):
    # Spark's row hash skips nulls, so these two different rows hash alike.
    cols = ("Entry_ID string, Assigned_chem_shift_list_ID string, ID string, Comp_index_ID string, Comp_ID string, "
            "Atom_ID string, Atom_type string, Atom_isotope_number string, Val string, Val_err string, Ambiguity_code string")
    base = ["1", "1", "5", "2", "ALA", "CA", "C", "13", None, None, None]
    one = base[:8] + [None, "52.1", None]
    other = base[:8] + ["52.1", None, None]
    twice = base[:8] + ["50.0", None, "1"]
    shifts = spark.createDataFrame([tuple(one), tuple(other), tuple(twice), tuple(twice)], cols)
    assert shifts.select(F.xxhash64(*shifts.columns).alias("h")).distinct().count() == 2
    got = [tuple(r) for r in audit.duplicate_shift_rows(shifts).collect()]
    assert got == [("1", "1", "5", "ALA", "CA", "50.0", 2)]
