"""Comparison of published statistics versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["product", "comp_id", "atom_id"]


def stats_version_diff(published: DataFrame, old: int | None = None, new: int | None = None) -> DataFrame:
    """Per residue-atom group, what version ``new`` changes against version ``old``.

    By default the greatest version is compared with the next lower one; a
    single version adds every group. Values that are no finite number count as null.
    """
    if new is None:
        new = published.agg(F.max("version")).first()[0]
    if old is None:
        old = published.where(F.col("version") < F.lit(new)).agg(F.max("version")).first()[0]

    def side(version, name: str) -> DataFrame:
        def finite(c: str):
            return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c)).alias(f"{name}_{c}")

        rows = published.where(F.col("version") == F.lit(version)).distinct()
        return rows.select(*GROUP, F.col("count").alias(f"{name}_count"), finite("avg"), finite("std"))

    both = side(new, "new").join(side(old, "old"), GROUP, "full")
    same = F.lit(True)
    for c in ("count", "avg", "std"):
        same = same & F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
    change = (
        F.when(F.col("old_count").isNull(), "added").when(F.col("new_count").isNull(), "removed")
        .when(same, "unchanged").otherwise("changed")
    )
    zero = F.lit(0).cast("bigint")
    return both.select(
        *GROUP, change.alias("change"), (F.coalesce("new_count", zero) - F.coalesce("old_count", zero)).alias("count_change"),
        *[(F.col(f"new_{c}") - F.col(f"old_{c}")).alias(f"{c}_change") for c in ("avg", "std")],
    )


STATS_VERSION_DIFF_SQL = """
WITH v AS (SELECT max(version) AS new FROM stats_version),
o AS (SELECT max(version) AS old FROM stats_version, v WHERE version < new),
n AS (SELECT DISTINCT product, comp_id, atom_id, count, avg, std FROM stats_version, v WHERE version = new),
p AS (SELECT DISTINCT product, comp_id, atom_id, count, avg, std FROM stats_version, o WHERE version = old)
SELECT product, comp_id, atom_id,
  CASE WHEN p.count IS NULL THEN 'added' WHEN n.count IS NULL THEN 'removed'
    WHEN n.count = p.count AND n.avg IS NOT DISTINCT FROM p.avg AND n.std IS NOT DISTINCT FROM p.std THEN 'unchanged'
    ELSE 'changed' END AS change,
  coalesce(n.count, 0) - coalesce(p.count, 0) AS count_change, n.avg - p.avg AS avg_change, n.std - p.std AS std_change
FROM n FULL JOIN p USING (product, comp_id, atom_id)
"""
