"""Sequence records from per-entry FASTA files, and FASTA libraries.

Each file is split into records with array expressions on its own row, so
parsing needs no shuffle and no per-row Python: a record starts at a line
beginning with '>' and runs to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.constants import FASTA_LINE_WIDTH, FASTA_TYPES, MIN_SEQUENCE_LENGTH
from shiftlake.functions.scalar import sequence_normalize, strip_ws
from shiftlake.sources.folders import write_single_file

# <folder>/clean/<folder>.<type>.fasta with folder bmr<N>.
FASTA_FILE = r"^(bmr(\d+))/clean/(bmr\d+)\.(prot|dna|rna)\.fasta$"


def fasta_scan(files: DataFrame) -> DataFrame:
    """(path, record, entry_id, restype, header, sequence) for every FASTA record.

    Text before the first header belongs to no record. Headers are trimmed;
    sequences lose all white space and are upper-cased. Records are
    independent of each other.
    """
    path = F.col("path")
    fasta = files.where(path.rlike(FASTA_FILE)).where(
        F.regexp_extract(path, FASTA_FILE, 1) == F.regexp_extract(path, FASTA_FILE, 3)
    )
    kind = F.regexp_extract(path, FASTA_FILE, 4)
    restype = None
    for suffix, name in FASTA_TYPES.items():
        restype = F.when(kind == suffix, F.lit(name)) if restype is None else restype.when(kind == suffix, F.lit(name))
    pieces = fasta.select(
        "path",
        F.regexp_extract(path, FASTA_FILE, 2).alias("entry_id"),
        restype.alias("restype"),
        F.posexplode(F.split(F.col("content").cast("string"), r"(?:^|\n)>")).alias("record", "chunk"),
    ).where(F.col("record") > 0)
    first_break = F.instr(F.col("chunk"), "\n")
    header = F.when(first_break > 0, F.substring_index(F.col("chunk"), "\n", 1)).otherwise(F.col("chunk"))
    body = F.when(first_break > 0, F.expr("substring(chunk, instr(chunk, '\n') + 1)")).otherwise(F.lit(""))
    return pieces.select(
        "path",
        F.col("record").cast("int").alias("record"),
        "entry_id",
        "restype",
        strip_ws(header).alias("header"),
        sequence_normalize(body).alias("sequence"),
    )


def sequence_length_filter(records: DataFrame, minimum=None) -> DataFrame:
    """Records with enough informative residues (characters other than 'X')."""
    minimum = minimum or MIN_SEQUENCE_LENGTH
    needed = None
    for name, n in minimum.items():
        cond = F.col("restype") == name
        needed = F.when(cond, F.lit(n)) if needed is None else needed.when(cond, F.lit(n))
    informative = F.length(F.translate(F.col("sequence"), "X", ""))
    return records.where(informative >= needed)


def fasta_lines(records: DataFrame, width: int = FASTA_LINE_WIDTH) -> DataFrame:
    """Add the written header line, the wrapped sequence lines and their count."""
    header_line = F.substring(F.concat(F.lit(">"), F.col("header")), 1, width)
    wrapped = F.regexp_extract_all(F.col("sequence"), F.lit(f".{{1,{width}}}"), 0)
    return records.select(
        "*",
        header_line.alias("header_line"),
        wrapped.alias("_lines"),
    ).withColumn("lines", F.size("_lines").cast("int"))


def write_libraries(records: DataFrame, folder: str, width: int = FASTA_LINE_WIDTH) -> DataFrame:
    """Write one FASTA library per residue type under ``folder`` and report the records.

    Each library is the file ``<type>.fasta``, its records sorted by entry and
    record number; a type without records has an empty one.
    """
    lined = fasta_lines(records, width)
    text = F.concat_ws("\n", F.col("header_line"), F.array_join(F.col("_lines"), "\n"))
    for restype in FASTA_TYPES.values():
        library = lined.where(F.col("restype") == restype).orderBy(F.col("entry_id").cast("bigint"), "path", "record")
        write_single_file(library.select(text.alias("value")), f"{folder}/{restype}.fasta", "text")
    return lined.select("restype", "entry_id", "record", "path", "header_line", "lines")


# DuckDB SQL stating what fasta_scan and the length filter return (used by the tests).
FASTA_SCAN_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, '^bmr([0-9]+)/', 1) AS entry_id,
         CASE regexp_extract(path, '\.(prot|dna|rna)\.fasta$', 1) WHEN 'prot' THEN 'aa' ELSE
              regexp_extract(path, '\.(prot|dna|rna)\.fasta$', 1) END AS restype,
         decode(content) AS text
  FROM entry_file
  WHERE regexp_full_match(path, '(bmr[0-9]+)/clean/(bmr[0-9]+)\.(prot|dna|rna)\.fasta')
    AND regexp_extract(path, '^(bmr[0-9]+)/', 1) = regexp_extract(path, '/clean/(bmr[0-9]+)\.', 1)
), pieces AS (
  SELECT path, entry_id, restype, unnest(regexp_split_to_array(text, '(^|\n)>')) AS chunk,
         generate_subscripts(regexp_split_to_array(text, '(^|\n)>'), 1) AS idx
  FROM f
)
SELECT path, CAST(idx - 1 AS INTEGER) AS record, entry_id, restype,
       trim(CASE WHEN strpos(chunk, chr(10)) > 0 THEN substr(chunk, 1, strpos(chunk, chr(10)) - 1) ELSE chunk END,
            ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS header,
       upper(regexp_replace(CASE WHEN strpos(chunk, chr(10)) > 0 THEN substr(chunk, strpos(chunk, chr(10)) + 1) ELSE '' END,
             '\s+', '', 'g')) AS sequence
FROM pieces WHERE idx > 1
"""

SEQUENCE_LENGTH_FILTER_SQL = f"""
SELECT * FROM ({FASTA_SCAN_SQL}) r
WHERE length(replace(sequence, 'X', '')) >= CASE restype WHEN 'aa' THEN 15 ELSE 5 END
"""
