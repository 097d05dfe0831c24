"""CSV tables bound to declared schemas by header name.

Files are read with Spark's CSV source as text columns, so quoted commas,
doubled quotes and line breaks are handled by the reader. A quoted empty
field ("") is the empty string and an empty unquoted field is null. Columns
are then matched to the declared schema by header name (spaces and quotes
removed, case ignored), in any order, and cast. A value that does not cast,
or a record with too few or too many fields, makes the load fail rather than
silently becoming null or being cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker that never occurs in text, so only empty unquoted fields read as null.
NEVER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NEVER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_key(name: str) -> str:
    """Normalised header name: spaces and quotes removed, lower case."""
    return "".join(ch for ch in name if ch not in " \t\"'").lower()


# Holds the text of a record whose number of fields differs from the header's.
MALFORMED = "_malformed"


def read_text_csv(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """A CSV file (or folder of parts) with every column as text, named by its header.

    The last column, ``_malformed``, is null but for records with too few or too many fields.
    """
    reader = spark.read.options(**{**READ_OPTIONS, **(options or {})})
    columns = [T.StructField(name, T.StringType()) for name in reader.csv(path).columns]
    schema = T.StructType([*columns, T.StructField(MALFORMED, T.StringType())])
    return reader.schema(schema).option("columnNameOfCorruptRecord", MALFORMED).csv(path)


def _typed(raw: Column, dtype: T.DataType) -> Column:
    return raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)


@dataclass
class Bound:
    """A CSV bound to a schema: typed rows and the count of what does not fit it."""

    df: DataFrame
    # One row: "bad", the values that do not cast and the records with a wrong number of
    # fields, "filled", the values of the first column, and "rows", all records.
    bad_values: DataFrame


def bind_by_header(text: DataFrame, schema: T.StructType) -> Bound:
    """Select and cast the declared columns of a text DataFrame by header name.

    Missing declared columns are null; unknown columns are ignored.
    """
    by_key = {header_key(c): c for c in text.columns if c != MALFORMED}
    typed, bad = [], [F.col(MALFORMED).isNotNull().cast("int")] if MALFORMED in text.columns else []
    for field in schema.fields:
        source = by_key.get(header_key(field.name))
        if source is None:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(f"`{source}`")
        value = _typed(raw, field.dataType)
        typed.append(value.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            bad.append(F.when(raw.isNotNull() & value.isNull(), F.lit(1)).otherwise(F.lit(0)))
    bad_count = F.lit(0) if not bad else sum(bad[1:], bad[0])
    return Bound(
        text.select(*typed),
        # Counting a real column too: Spark refuses to read malformed records on their own.
        text.agg(
            F.coalesce(F.sum(bad_count), F.lit(0)).cast("bigint").alias("bad"),
            F.count(F.col(f"`{text.columns[0]}`")).alias("filled"),
            F.count(F.lit(1)).alias("rows"),
        ),
    )


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> Bound:
    """Read a CSV file and bind it to ``schema`` by header name."""
    return bind_by_header(read_text_csv(spark, path), schema)


def write_csv(df: DataFrame, path: str, options: dict | None = None) -> None:
    """Write ``df`` as CSV with a header; null stays distinguishable from ''.

    Null is written as an empty unquoted field and '' as a quoted empty
    field, and leading or trailing spaces are kept. A table with one column
    would write a null as an empty line, which readers skip, so such tables
    are written with every value quoted and null as an unquoted marker.
    """
    opts = {**WRITE_OPTIONS, **(options or {})}
    df.write.options(**opts).mode("errorifexists").csv(path)


SINGLE_COLUMN_NULL = r"\N"


def csv_options_for(df_columns: int) -> dict:
    """Write/read options that keep nulls for a table with the given column count."""
    if df_columns == 1:
        return {"quoteAll": "true", "nullValue": SINGLE_COLUMN_NULL}
    return {}
