"""Entry-file reader, quarantine and dictionary tables on small hand-made files."""

from __future__ import annotations

import pytest
from shiftlake.plans import jobs

# A made-up entry file for the tests, with a quoted value, a comment,
# semicolon text, a null marker and a loop of two rows.
GOOD = """data_123
# a comment line
save_entry_information
   _Entry.Sf_category   entry_information
   _Entry.ID   123
   _Entry.Title
;
A title with 'quotes'
over two lines
;
   _Entry.Type   .
save_

save_shifts
   _Assigned_chem_shift_list.Sf_category   assigned_chemical_shifts
   loop_
      _Atom_chem_shift.ID
      _Atom_chem_shift.Comp_ID
      _Atom_chem_shift.Val

      1 ALA 'it''s'
      2 GLY 4.2
   stop_
save_
"""


DICTIONARY = [
    ("Entry", "ID", 1, "integer", False),
    ("Entry", "Title", 2, "text", False),
    ("Entry", "Type", 3, "text", False),
    ("Atom_chem_shift", "ID", 1, "integer", False),
    ("Atom_chem_shift", "Comp_ID", 2, "text", False),
    ("Atom_chem_shift", "Val", 3, "numeric", False),
    ("Atom_chem_shift", "Entry_ID", 4, "text", True),
    ("Assigned_chem_shift_list", "Sf_ID", 1, "bigint", False),
    ("Assigned_chem_shift_list", "Entry_ID", 2, "text", True),
]


def _files(spark, items):
    files = spark.createDataFrame([(p, e, a) for p, e, a, _ in items], "path string, entry_id string, archive string")
    contents = spark.createDataFrame(
        [(p, bytearray(t.encode())) for p, _e, _a, t in items], "path string, content binary"
    )
    return files, contents


def test_private_categories_removed(spark, sf001):
    purged = jobs.private_table_purge(spark, sf001)
    assert purged.where("category IN ('Contact_person', 'Upload_data')").count() == 0
    ingested = jobs.star_ingest(spark, sf001)
    kept = ingested.where("category NOT IN ('Contact_person', 'Upload_data')").count()
    assert purged.agg({"values": "sum"}).first()[0] == kept
