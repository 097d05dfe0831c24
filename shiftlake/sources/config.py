"""Configuration files kept in a (path, modification_time, content) table.

Alias maps, the table dictionary and the lookup CSVs arrive as small text
files. They are read here as DataFrames, or unpacked for readers of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlake.sources.folders import write_text_file

SOFTWARE_ALIASES = "maps/software_aliases.json"
TASK_ALIASES = "maps/task_aliases.json"
SOFTWARE_VENDORS = "maps/software_vendors.json"
DICTIONARY = "dict/dict.columns.csv"
LOOKUP_PREFIX = "lookup/"

ALIAS_MAP_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
VENDOR_MAP_TYPE = T.MapType(T.StringType(), T.StringType())
STRICT = {"mode": "FAILFAST"}


def unpack_config(config_file: DataFrame, folder: str) -> str:
    """Write every configuration file of the table as ``<folder>/<path>``; return ``folder``.

    These files are small and few whatever the archive's size, so they are written one by one.
    """
    for row in config_file.select("path", F.col("content").cast("string").alias("content")).toLocalIterator():
        write_text_file(config_file.sparkSession, f"{folder}/{row.path}", row.content or "")
    return folder


def config_text(config_file: DataFrame, path: str) -> DataFrame:
    """The one-row (path, content) DataFrame of a configuration file."""
    return config_file.where(F.col("path") == path).select("path", F.col("content").cast("string").alias("content"))


def alias_rows(config_file: DataFrame, path: str, map_name: str) -> DataFrame:
    """Flat rows of an alias map ``{canonical: [alias, ...] or null}``.

    Each canonical key yields its lower-cased self plus each lower-cased
    alias, deduplicated; a null list yields only the key row. A missing file
    yields no rows (the cleanup that uses it then changes nothing); one that
    does not parse fails the job.
    """
    entries = config_text(config_file, path).select(
        F.explode(F.from_json("content", ALIAS_MAP_TYPE, STRICT)).alias("key", "aliases")
    )
    own = entries.select("key", F.lower("key").alias("alias"))
    listed = entries.select("key", F.explode("aliases").alias("alias")).select("key", F.lower("alias").alias("alias"))
    return (
        own.unionByName(listed)
        .where(F.col("alias").isNotNull())
        .distinct()
        .select(F.lit(map_name).alias("map"), "key", "alias", F.lit(None).cast("string").alias("value"))
    )


def vendor_rows(config_file: DataFrame, path: str = SOFTWARE_VENDORS) -> DataFrame:
    """Flat rows of the software-to-vendor map; keys are kept exactly."""
    return config_text(config_file, path).select(
        F.lit("vendor").alias("map"),
        F.explode(F.from_json("content", VENDOR_MAP_TYPE, STRICT)).alias("key", "value"),
    ).select("map", "key", F.col("key").alias("alias"), "value")


def refuse_conflicts(rows: DataFrame) -> DataFrame:
    """Fail when one alias of a map points to two canonical names."""
    keys = rows.groupBy("map", "alias").agg(F.countDistinct("key").alias("_keys"))
    return rows.join(keys, ["map", "alias"]).select(
        "map",
        # The check is on the key, which every reader of the map uses.
        F.when(
            F.col("_keys") > 1,
            F.raise_error(F.concat(F.lit("alias maps to two names: "), F.col("alias"))),
        )
        .otherwise(F.col("key"))
        .alias("key"),
        "alias",
        "value",
    )


def alias_map_load(config_file: DataFrame) -> DataFrame:
    """All three maps as (map, key, alias, value) rows."""
    software = refuse_conflicts(alias_rows(config_file, SOFTWARE_ALIASES, "software"))
    task = refuse_conflicts(alias_rows(config_file, TASK_ALIASES, "task"))
    return software.unionByName(task).unionByName(vendor_rows(config_file))
