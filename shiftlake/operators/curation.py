"""Checks of depositions before their release."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.constants import OUTLIER_SIGMA
from shiftlake.functions.scalar import strip_ws
from shiftlake.operators import ingest, tracking
from shiftlake.operators.joins import materialize, sized
from shiftlake.sources import files

DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


class DepositionCheck:
    """Macromolecule entry files that are not yet released, checked against published statistics."""

    def __init__(self, entry_files: DataFrame, entrylog: DataFrame, dictionary: DataFrame):
        self.entry_files = entry_files
        self.entrylog = entrylog
        self.dictionary = dictionary

    @cached_property
    def depositions(self) -> DataFrame:
        """(path, entry_id, archive) of the files; empty ones are among them."""
        released = sized(tracking.released_ids(self.entrylog).select(F.col("entry_id").alias("_rel")).where("_rel is not null").distinct())
        found = files.classify_paths(self.entry_files).where((F.col("archive") == files.MACRO) & F.col("problem").isNull())
        return materialize(found.join(released.side(), F.col("entry_id") == F.col("_rel"), "left_anti").select("path", "entry_id", "archive"))

    @cached_property
    def parsed(self) -> DataFrame:
        return materialize(ingest.parse_files(self.depositions, self.entry_files.select("path", "content")))

    @cached_property
    def unchecked(self) -> DataFrame:
        """(path, entry_id, reason) of files that could not be checked."""
        found = ingest.quarantine(self.depositions, self.entry_files.select("path", "content"), self.parsed, self.dictionary)
        return materialize(found)

    def doubtful_shifts(self, statistics: dict[str, DataFrame], sigma: float = OUTLIER_SIGMA) -> DataFrame:
        """Shifts outside avg ± sigma·std of their residue and atom, and those that are no decimal numbers.

        ``statistics`` are tables of disjoint residues with ``comp_id``, ``atom_id``, ``avg`` and ``std``.
        Shifts without such a group or without a value are not reported; repeated ones are each time.
        """
        groups = sized(reduce(DataFrame.unionAll, (df.select("comp_id", "atom_id", "avg", "std") for df in statistics.values())))
        values = ingest.accepted_values(self.parsed, self.unchecked).where("category = 'Atom_chem_shift'")
        rows = values.groupBy("path", "entry_id", "frame_index", "row").pivot("tag", ["ID", "Comp_ID", "Atom_ID", "Val"]).agg(F.first("value"))
        rows = rows.select("entry_id", F.col("ID").alias("id"), F.col("Comp_ID").alias("comp_id"), F.col("Atom_ID").alias("atom_id"), F.col("Val").alias("value"))
        text = strip_ws("value")
        number = F.when(text.rlike(DECIMAL), text.try_cast("decimal(38,12)"))
        width = F.col("std") * F.lit(sigma)
        # A number too large for the type is further off than any deviation.
        outside = (number < F.col("avg") - width) | (number > F.col("avg") + width) | (number.isNull() & F.col("std").isNotNull())
        problem = F.when(~text.rlike(DECIMAL), "not a number").when(outside, "outlier")
        found = rows.where("value is not null").join(groups.side(), ["comp_id", "atom_id"]).withColumn("problem", problem)
        return found.where("problem is not null").select("entry_id", "id", "comp_id", "atom_id", "value", "avg", "std", "problem")
