"""Properties the statistics and cleanups must keep whatever the input."""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shiftlake.operators.stats import group_stats
from shiftlake.plans import jobs
from shiftlake.sources import config
from tests.conftest import rows_of


def test_filtered_counts_never_exceed_full_counts(spark, sf001):
    for full, filtered in (
        (jobs.stats_rna_full, jobs.stats_rna_filtered),
        (jobs.stats_dna_full, jobs.stats_dna_filtered),
        (jobs.stats_aa_full, jobs.stats_aa_filtered),
    ):
        totals = {(r.comp_id, r.atom_id): r["count"] for r in full(spark, sf001).collect()}
        for r in filtered(spark, sf001).collect():
            assert r["count"] <= totals[(r.comp_id, r.atom_id)]


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(rows_of(jobs.stats_aa_filtered(spark, sf0001).collect()))
            results.append(rows_of(jobs.hot_entry_profile(spark, sf0001).collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _half_away(value: decimal.Decimal) -> decimal.Decimal:
    return value.quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.decimals(min_value=-200, max_value=200, places=6, allow_nan=False), min_size=1, max_size=12))
def test_published_mean_rounds_half_away_from_zero(spark, values):
    rows = spark.createDataFrame(
        [("1", "ALA", "CA", "C", v) for v in values],
        "entry_id string, comp_id string, atom_id string, atom_type string, val decimal(18,6)",
    )
    got = group_stats(rows).collect()[0]
    exact = sum(values, decimal.Decimal(0)) / decimal.Decimal(len(values))
    assert got["count"] == len(values)
    assert got["min"] == min(values) and got["max"] == max(values)
    assert got["avg"] == _half_away(exact)
