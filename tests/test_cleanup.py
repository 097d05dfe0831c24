"""Cleanup queries checked against DuckDB SQL, plus hand-made edge cases."""

from __future__ import annotations

import pytest

from shiftlake.functions.scalar import match_key
from shiftlake.sources import config


def test_match_key_collapses_first_run_only(spark):
    df = spark.createDataFrame([("  Spin   Fit  Two ",), ("\tPyMOL",), (None,)], "n string")
    got = [r[0] for r in df.select(match_key("n")).collect()]
    assert got == ["spin fit  two", " pymol", None]


def _config(spark, path, text):
    return spark.createDataFrame([(path, text)], "path string, content string")


def test_conflicting_alias_fails(spark):
    cfg = _config(spark, config.SOFTWARE_ALIASES, '{"A": ["x"], "B": ["X"]}')
    rows = config.alias_rows(cfg, config.SOFTWARE_ALIASES, "software")
    with pytest.raises(Exception, match="two names"):
        config.refuse_conflicts(rows).collect()


def test_null_alias_list_and_repeats(spark):
    cfg = _config(spark, config.TASK_ALIASES, '{"geometry": null, "refinement": ["Refinement", "refinement", "water refinement"]}')
    rows = sorted(tuple(r) for r in config.alias_rows(cfg, config.TASK_ALIASES, "task").collect())
    assert rows == [
        ("task", "geometry", "geometry", None),
        ("task", "refinement", "refinement", None),
        ("task", "refinement", "water refinement", None),
    ]
