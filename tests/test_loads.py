"""Archive drops from file to snapshot, and the stores and readers below them, against brute force."""

from __future__ import annotations

import csv
import glob
import json
import os
import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from shiftlake.sources.folders import write_single_file
from shiftlake.sources.tables import Archive

DICTIONARY = [
    ("Entry", "ID", 1, "integer", False), ("Entry", "Type", 2, "text", False), ("Entry", "Title", 3, "text", False),
    ("Contact_person", "Family_name", 1, "text", False), ("Contact_person", "Entry_ID", 2, "text", True),
    ("Software", "Name", 1, "text", False), ("Software", "Entry_ID", 2, "text", True),
    ("Vendor", "Name", 1, "text", False), ("Task", "Task", 1, "text", False),
    ("Atom_chem_shift", "ID", 1, "integer", False), ("Atom_chem_shift", "Comp_ID", 2, "text", False),
    ("Atom_chem_shift", "Atom_ID", 3, "text", False), ("Atom_chem_shift", "Val", 4, "numeric", False), ("Atom_chem_shift", "Entry_ID", 5, "text", True),
]
MAPS = {
    "maps/software_aliases.json": {"PyMol": ["pymol viewer"], "NMRTool": None}, "maps/task_aliases.json": {"processing": ["data  work"]},
    "maps/software_vendors.json": {"NMRTool": "Tool Makers"},
}


def made_up(entry, extra="", shifts="1 ALA CA 52.1"):
    """An entry file made up for these tests, with a made-up contact."""
    return f"""data_{entry}
save_info
   _Entry.Sf_category entry_information
   _Entry.ID {entry}
   _Entry.Title
;
First line
second line
;
   {extra}
   loop_
      _Contact_person.Family_name
      Secretname
   stop_
save_
save_program
   _Software.Name 'Pymol  Viewer'
   loop_
      _Vendor.Name
      'old delano' ''
   stop_
   loop_
      _Task.Task
      'Data work' other .
   stop_
save_
save_shifts
   loop_
      _Atom_chem_shift.ID _Atom_chem_shift.Comp_ID _Atom_chem_shift.Atom_ID _Atom_chem_shift.Val
      {shifts}
   stop_
save_
"""


@pytest.fixture()
def drop(spark, tmp_path):
    """A real archive folder with good, broken, private and missing entries."""
    held = {
        "bmr11/bmr11_3.str": made_up(11), "bmr12/bmr12_3.str": made_up(12, "_Entry.Type ."), "bmr13/bmr13_3.str": made_up(13, "_Entry.Colour red"),
        "bmr14/bmr14_3.str": made_up(14, "_Entry.Type"), "bmr15/bmr15_3.str": made_up(15), "bmr16/bmr16_3.str": "",
        "bmse000001/bmse000001.str": made_up("bmse000001"), "bmse000002/bmse000002.str": made_up("bmse000002", shifts="1 ALA CA wide"),
        "bmr17/other.txt": "x", "bmr18": "a plain file", "notes/readme.str": "x",
    }
    for path, text in held.items():
        place = tmp_path / "archive" / path
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_text(text)
    (tmp_path / "archive" / "bmr19").mkdir()
    return f"{tmp_path}/archive"


@pytest.fixture()
def tracking_log(spark):
    rows = [(i, i, "rel") for i in (11, 12, 13, 14, 16)] + [(15, 15, "nd")]
    return spark.createDataFrame(rows, "depnum long, accession long, status string")


def test_a_single_file_keeps_the_order_of_its_rows(spark, tmp_path):
    rows = spark.range(5000).repartition(7).select(F.col("id").cast("string").alias("value"), "id").orderBy(F.desc("id"))
    write_single_file(rows.select("value"), f"{tmp_path}/rows.txt", "text")
    assert open(f"{tmp_path}/rows.txt").read().split() == [str(i) for i in range(4999, -1, -1)]
    assert [p for p in os.listdir(tmp_path) if not p.startswith(".")] == ["rows.txt"]
    with pytest.raises(FileExistsError):
        write_single_file(rows.select("value"), f"{tmp_path}/rows.txt", "text")
