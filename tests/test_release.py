"""Release gating and file discovery checked against DuckDB SQL and hand-made cases."""

from __future__ import annotations

import pytest

from shiftlake.operators import release
from shiftlake.plans import jobs
from tests.conftest import assert_same

CASES = [
    (jobs.released_components, release.RELEASED_COMPONENTS_SQL),
    (jobs.component_release, release.COMPONENT_RELEASE_SQL),
    (jobs.component_bond_release, release.COMPONENT_BOND_RELEASE_SQL),
    (jobs.entity_release, release.ENTITY_RELEASE_SQL),
    (jobs.entry_file_discovery, release.ENTRY_FILE_DISCOVERY_SQL),
    (jobs.release_gate, release.RELEASE_GATE_SQL),
    (jobs.release_reconciliation, release.RELEASE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, data_root, job, query):
    root = f"{data_root}/odd"
    assert_same(job(spark, root), root, query)


def test_entity_children_need_one_parent(spark):
    comps = spark.createDataFrame([("L1", "HOLD"), ("L2", None)], "ID string, Release_status string")
    entity = spark.createDataFrame([(1, "L1"), (2, "L2"), (3, None)], "Sf_ID bigint, Nonpolymer_comp_ID string")
    child = spark.createDataFrame([(1, "e"), (2, "e"), (3, "e"), (4, "e")], "Sf_ID bigint, Entry_ID string")
    got = sorted(tuple(r) for r in release.entity_children_release(child, entity, comps).collect())
    assert got == [(2, "L2"), (3, None), (4, None)]
    twice = entity.unionByName(spark.createDataFrame([(2, "L3")], "Sf_ID bigint, Nonpolymer_comp_ID string"))
    with pytest.raises(Exception, match="two parent"):
        release.entity_children_release(child, twice, comps).collect()
