"""Physical plans: no Cartesian products and no Python outside the entry-file reader."""

from __future__ import annotations

import contextlib
import io

import pytest

from shiftlake.plans import jobs

# Jobs that return a lazy plan over the archive tables (jobs that write files
# run eagerly and are checked by their own tests).
LAZY_JOBS = (
    "stats_rna_full", "stats_rna_filtered", "stats_dna_full", "stats_dna_filtered", "stats_aa_full",
    "stats_aa_filtered", "stats_nonstandard", "stats_dna_validator", "stats_aa_validator",
    "stats_entry_contributions", "screening_impact", "aromatic_entries", "global_exclusions",
    "range_rule_screen", "sigma_screen", "family_exclusions", "released_ids", "deposition_ids",
    "withdrawn_ids", "queue_on_hold", "queue_in_process", "queue_last_returned", "processing_queue",
    "queue_report", "pdb_links", "deposition_turnaround", "alias_map_load", "software_name_cleanup", "task_name_cleanup",
    "vendor_name_cleanup", "entry_type_fill", "entity_name_cleanup", "software_usage_report",
    "released_components", "component_release", "component_bond_release", "entity_release",
    "entry_file_discovery", "release_gate", "release_reconciliation", "shift_value_audit",
    "duplicate_shift_rows", "entry_shift_summary", "hot_entry_profile", "approx_shift_quantiles",
    "approx_entries_per_group", "entry_reference_offset", "fasta_scan", "sequence_length_filter",
    "surrogate_ids", "star_ingest",
)
PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
# The NMR-STAR reader is the one step that runs Python on executors.
PYTHON_ALLOWED = {"star_ingest"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_pairs_and_no_stray_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not [p for p in PAIRS if p in plan]
    if name not in PYTHON_ALLOWED:
        assert not [p for p in PYTHON if p in plan]


def test_family_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.stats_aa_full(spark, sf0001))
    assert "PushedFilters: [In(Comp_ID" in plan
    # The outlier pass needs neither the entry nor the element: three of eleven columns are read.
    assert "ReadSchema: struct<Comp_ID:string,Atom_ID:string,Val:string>" in plan
    assert "Ambiguity_code" not in plan
