"""Statistics products and screens checked against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from shiftlake.functions.constants import AMINO_ACIDS, DNA_RESIDUES, pseudo_atoms_for
from shiftlake.plans import jobs
from shiftlake.plans import statistics_sql as sql
from tests.conftest import assert_same, rows_of

CASES = [
    (jobs.stats_rna_full, sql.STATS_RNA_FULL_SQL),
    (jobs.stats_rna_filtered, sql.STATS_RNA_FILTERED_SQL),
    (jobs.stats_dna_full, sql.STATS_DNA_FULL_SQL),
    (jobs.stats_dna_filtered, sql.STATS_DNA_FILTERED_SQL),
    (jobs.stats_aa_full, sql.STATS_AA_FULL_SQL),
    (jobs.stats_aa_filtered, sql.STATS_AA_FILTERED_SQL),
    (jobs.stats_nonstandard, sql.STATS_NONSTANDARD_SQL),
    (jobs.stats_dna_validator, sql.STATS_DNA_VALIDATOR_SQL),
    (jobs.stats_aa_validator, sql.STATS_AA_VALIDATOR_SQL),
    (jobs.aromatic_entries, sql.AROMATIC_ENTRIES_SQL),
    (jobs.global_exclusions, sql.GLOBAL_EXCLUSIONS_SQL),
    (jobs.range_rule_screen, sql.RANGE_RULE_SCREEN_SQL),
    (jobs.sigma_screen, sql.SIGMA_SCREEN_SQL),
    (jobs.family_exclusions, sql.FAMILY_EXCLUSIONS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), sf001, query)


def test_entry_contributions_match_sql(spark, sf001):
    assert_same(jobs.stats_entry_contributions(spark, sf001), sf001, sql.STATS_ENTRY_CONTRIBUTIONS_SQL)


SHIFT_COLUMNS = (
    "Entry_ID string, Assigned_chem_shift_list_ID string, ID string, Comp_index_ID string, Comp_ID string, "
    "Atom_ID string, Atom_type string, Atom_isotope_number string, Val string, Val_err string, Ambiguity_code string"
)


def _small_archive(tmp_path, spark):
    """A few shift rows with the awkward cases: a raw pseudo-atom name in a residue
    without that rule (VAL MG, probed by HG21 like VAL MG2), null and padded values,
    a repeated row, a value far outside its group and a one-value group."""
    rows = []
    for e in range(1, 7):
        for i, atom in enumerate(("HG21", "HG22", "HG23")):
            rows.append((str(e), "1", str(i), "1", "VAL", atom, "H", "1", f"{0.9 + e * 0.01:.2f}", None, None))
        rows.append((str(e), "1", "9", "1", "VAL", "MG", "H", "1", f"{0.5 + e * 0.001:.3f}", None, None))
        rows.append((str(e), "1", "10", "1", "ALA", "CA", "C", "13", f" {52 + e * 0.1:.1f}", None, None))
    rows.append(("7", "1", "1", "1", "ALA", "CA", "C", "13", "95.0", None, None))
    rows.append(("7", "1", "1", "1", "ALA", "CA", "C", "13", "95.0", None, None))
    rows.append(("7", "1", "2", "1", "ALA", "HB1", "H", "1", None, None, None))
    rows.append(("8", "1", "1", "1", "DT", "H71", "H", "1", "1.6", None, None))
    rows.append(("8", "1", "2", "1", "A", "C8", "C", "13", "140.1", None, None))
    root = str(tmp_path)
    spark.createDataFrame(rows, SHIFT_COLUMNS).write.parquet(f"{root}/atom_chem_shift.parquet")
    spark.createDataFrame([(1, "9", "X", "L", None, None, None, "REL", None)],
                          "Sf_ID bigint, Entry_ID string, ID string, Name string, Type string, Formula string, "
                          "Aromatic string, Release_status string, InCHi_code string").write.parquet(f"{root}/chem_comp.parquet")
    spark.createDataFrame([(1, "9", "X", "1", "C1", "C2", "SING", "no")],
                          "Sf_ID bigint, Entry_ID string, Comp_ID string, ID string, Atom_ID_1 string, Atom_ID_2 string, "
                          "Value_order string, Aromatic_flag string").write.parquet(f"{root}/chem_comp_bond.parquet")
    spark.createDataFrame([(1, "3", "1", "E", "polymer", None, "yes", None, None, None)],
                          "Sf_ID bigint, Entry_ID string, ID string, Name string, Type string, Polymer_type string, "
                          "Paramagnetic string, Nonpolymer_comp_ID string, Polymer_seq_one_letter_code string, "
                          "Polymer_seq_one_letter_code_can string").write.parquet(f"{root}/entity.parquet")
    return root


def test_entry_contributions_add_up_to_the_products(spark, tmp_path):
    root = _small_archive(tmp_path, spark)
    got = jobs.stats_entry_contributions(spark, root)
    assert_same(got, root, sql.STATS_ENTRY_CONTRIBUTIONS_SQL)
    rows = got.collect()
    members = {(res, label): len(m) for res, m, label in pseudo_atoms_for(AMINO_ACIDS + DNA_RESIDUES)}
    for family, full, filtered in (("aa", jobs.stats_aa_full, jobs.stats_aa_filtered),
                                   ("dna", jobs.stats_dna_full, jobs.stats_dna_filtered),
                                   ("rna", jobs.stats_rna_full, jobs.stats_rna_filtered)):
        mine = [r for r in rows if r.family == family]
        for r in full(spark, root).collect():
            group = [c for c in mine if (c.comp_id, c.atom_id) == (r.comp_id, r.atom_id)]
            k = members.get((r.comp_id, r.atom_id), 1)
            assert sum(c.values for c in group) // k == r["count"]
            assert sum(c.outliers for c in group) == r.num_outliers
        for r in filtered(spark, root).collect():
            group = [c for c in mine if (c.comp_id, c.atom_id) == (r.comp_id, r.atom_id) and c.kept]
            assert sum(c.values for c in group) // members.get((r.comp_id, r.atom_id), 1) == r["count"]
    # Entry 3 is paramagnetic, so no filtered product keeps it.
    assert not any(r.kept for r in rows if r.entry_id == "3")
    assert {r.atom_id for r in rows if r.comp_id == "VAL"} == {"MG", "MG2"}
    # Every VAL HG21 value lies outside the tight raw MG group and is charged to it.
    assert sum(r.outliers for r in rows if (r.comp_id, r.atom_id) == ("VAL", "MG")) == 6


def test_all_products_share_the_passes_over_the_partial_statistics(spark, tmp_path):
    """Four passes: groups of all entries, bounds of the screens, the screens, groups of the kept entries."""
    st = jobs.shift_statistics(spark, _small_archive(tmp_path, spark))
    partials, read = st.partials(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    st._partials[None] = partials.mapInArrow(counted, partials.schema)
    published = {name: rows_of(df.collect()) for name, df in st.published().items()}
    assert read.value == 4 * partials.count()
    # Each product alone, screened by itself, is the same.
    for name in published:
        assert published[name] == rows_of(getattr(jobs, name)(spark, str(tmp_path)).collect()), name


def test_screening_impact_matches_sql(spark, sf001):
    assert_same(jobs.screening_impact(spark, sf001), sf001, sql.SCREENING_IMPACT_SQL)


def test_screening_impact_agrees_with_the_products(spark, tmp_path):
    root = _small_archive(tmp_path, spark)
    got = {(r.family, r.comp_id, r.atom_id): r for r in jobs.screening_impact(spark, root).collect()}
    for family, full, filtered in (("aa", jobs.stats_aa_full, jobs.stats_aa_filtered),
                                   ("dna", jobs.stats_dna_full, jobs.stats_dna_filtered),
                                   ("rna", jobs.stats_rna_full, jobs.stats_rna_filtered)):
        kept = {(r.comp_id, r.atom_id): r for r in filtered(spark, root).collect()}
        for r in full(spark, root).collect():
            g = got[(family, r.comp_id, r.atom_id)]
            k = kept.get((r.comp_id, r.atom_id))
            assert g.full_count == r["count"]
            assert g.filtered_count == (k["count"] if k else 0)
            assert g.removed == g.full_count - g.filtered_count
            if k is not None and k.avg is not None and r.avg is not None:
                assert g.avg_change == k.avg - r.avg
    # Entry 3 is paramagnetic: its VAL values leave every VAL group.
    assert got[("aa", "VAL", "MG")].removed == 1
