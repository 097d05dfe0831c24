"""Domain constants of the chemical-shift statistics.

These values define published numbers, so they are stated here once, as plain
data, and every operator takes them as (overridable) arguments.
"""

from __future__ import annotations

# Residue families, by exact (case-sensitive) residue code.
RNA_RESIDUES = ("A", "C", "G", "U")
DNA_RESIDUES = ("DA", "DC", "DG", "DT")
AMINO_ACIDS = (
    "ALA", "ARG", "ASN", "ASP", "CYS", "GLN", "GLU", "GLY", "HIS", "ILE",
    "LEU", "LYS", "MET", "PHE", "PRO", "SER", "THR", "TRP", "TYR", "VAL",
)

FAMILIES = {"rna": RNA_RESIDUES, "dna": DNA_RESIDUES, "aa": AMINO_ACIDS}
STANDARD_RESIDUES = RNA_RESIDUES + DNA_RESIDUES + AMINO_ACIDS

# Pseudo-atoms: (residue, member atoms, label). The first member is the probe
# atom whose rows are counted as outliers of the collapsed group.
PSEUDO_ATOMS = (
    ("DT", ("H71", "H72", "H73"), "M7"),
    ("ALA", ("HB1", "HB2", "HB3"), "MB"),
    ("VAL", ("HG11", "HG12", "HG13"), "MG1"),
    ("VAL", ("HG21", "HG22", "HG23"), "MG2"),
    ("ILE", ("HG21", "HG22", "HG23"), "MG"),
    ("ILE", ("HD11", "HD12", "HD13"), "MD"),
    ("LEU", ("HD11", "HD12", "HD13"), "MD1"),
    ("LEU", ("HD21", "HD22", "HD23"), "MD2"),
    ("THR", ("HG21", "HG22", "HG23"), "MG"),
    ("MET", ("HE1", "HE2", "HE3"), "ME"),
    ("LYS", ("HZ1", "HZ2", "HZ3"), "QZ"),
)


def pseudo_atoms_for(residues):
    """The pseudo-atom rules that apply to a family of residues."""
    keep = set(residues)
    return tuple(rule for rule in PSEUDO_ATOMS if rule[0] in keep)


# Physical range rules for amino-acid shifts: (residues or None for any amino
# acid, atoms, Atom_type or None, excluded atoms, low bound, high bound).
# A value equal to a bound passes; None means the side is open.
RANGE_RULES = (
    (None, ("H",), None, (), -2.5, 22.0),
    (("HIS",), ("HD1",), None, (), 2.0, None),
    (("HIS",), ("HD2",), None, (), None, 12.0),
    (("HIS",), ("HE1",), None, (), None, 15.0),
    (("HIS",), ("HE2",), None, (), 2.0, None),
    (None, None, "H", ("H", "HE", "HE1", "HE2", "HD1", "HD2", "HZ", "HH"), -2.5, 10.0),
    (("ARG",), ("NE",), None, (), 60.0, 100.0),
    (("ARG",), ("NH1", "NH2"), None, (), 50.0, 90.0),
    (("PRO",), ("N",), None, (), 110.0, 150.0),
    (("LYS",), ("NZ",), None, (), 12.0, 52.0),
    (("HIS",), ("ND1", "NE2"), None, (), 160.0, 230.0),
    (("HIS",), ("CD1", "CD2"), None, (), 90.0, None),
    (("TYR",), ("CZ",), None, (), 90.0, None),
)

# Sigma multipliers: entries beyond EXCLUSION_SIGMA are screened out; values
# beyond OUTLIER_SIGMA are counted as outliers.
EXCLUSION_SIGMA = 8
OUTLIER_SIGMA = 3

# Numeric shapes of the published statistics.
VALUE_TYPE = "decimal(18,6)"
STAT_TYPE = "decimal(18,3)"
STAT_SCALE = 3

# Published statistics products and their CSV file names.
STATS_FILES = (
    ("stats_rna_full", "rna_full.csv"),
    ("stats_rna_filtered", "rna_filt.csv"),
    ("stats_dna_full", "dna_full.csv"),
    ("stats_dna_filtered", "dna_filt.csv"),
    ("stats_aa_full", "aa_full.csv"),
    ("stats_aa_filtered", "aa_filt.csv"),
    ("stats_nonstandard", "others.csv"),
)

# Entry type ranges: ids that are small-molecule structures although their
# number lies in the macromolecule range, the small-molecule range, and the
# upper bound (exclusive) of the macromolecule range.
SMALL_MOLECULE_IDS = (15443, 16041)
SMALL_MOLECULE_RANGE = (20000, 24999)
MACROMOLECULE_BELOW = 20000

# Tables holding personal data, emptied before anything is published.
PRIVATE_TABLES = ("Contact_person", "Upload_data")

# Queue labels.
LABEL_ON_PUBLICATION = "On publication"
LABEL_ON_PDB_RELEASE = "On release of PDB structure"
LABEL_RETURNED = "Returned to author"
LABEL_PROCESSING = "Being processed"
LABEL_WITHDRAWN = "Withdrawn"
WITHDRAWN_DEFAULT_DATE = "1969-12-31"

# Vendor spellings fixed for one viewer program: (software name, pattern,
# vendor), applied in order.
VENDOR_PATTERN_FIXES = (
    ("PyMol", "delano", "DeLano Scientific LLC."),
    ("PyMol", "dinger", "Schrodinger, LLC"),
)

# Sequence libraries: minimum number of informative (non-X) residues.
MIN_SEQUENCE_LENGTH = {"aa": 15, "dna": 5, "rna": 5}
FASTA_TYPES = {"prot": "aa", "dna": "dna", "rna": "rna"}
FASTA_LINE_WIDTH = 80
