"""Read and write granules as headerless TSV files with collection id, start and end columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import with_columns_evaluated_once, first_matching_rule

# Escaping these characters in ids keeps one record per line, so large files can be split across tasks.
# The backslash is escaped first, and in octal, to keep escape sequences unambiguous.
_ESCAPES = {"\\": "\\134", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _escape(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text


def write_granule_files(granules: DataFrame, path: str) -> None:
    """Write granules as TSV, with ISO 8601 timestamps (microseconds, ``Z`` suffix) and nulls as empty cells."""
    cells = (
        _escape(F.col("collection_id")),
        times.render_iso("start_ts"),
        times.render_iso("end_ts"),
    )
    granules.select(
        F.concat_ws("\t", *[F.coalesce(cell, F.lit("")) for cell in cells])
    ).write.text(path)


def read_granule_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line into a typed granule. Malformed rows include an error ``cause`` and the raw ``line``."""
    lines = (
        spark.read.schema("line string")
        .text(path)
        .withColumn("cells", F.split("line", "\t"))
    )
    parsed = with_columns_evaluated_once(
        lines,
        start_ts=times.parse_wall_time(F.get("cells", 1)),
        end_ts=times.parse_wall_time(F.get("cells", 2)),
    )
    cause = first_matching_rule(
        bad_line="size(cells) != 3", bad_time="start_ts IS NULL OR end_ts IS NULL"
    )
    return parsed.select(
        _unescape(F.get("cells", 0)).alias("collection_id"),
        "start_ts",
        "end_ts",
        cause.alias("cause"),
        F.when(cause.isNotNull(), F.col("line")).alias("line"),
    )
