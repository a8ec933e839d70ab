"""Uploaded CSV lists of collections: ``short name,version[,tolerance]``, with or without a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.text import (
    with_columns_evaluated_once,
    first_matching_rule,
    parse_int,
    strip,
)

# Values in the first cell that identify a header line.
HEADER_NAMES = ("short_name", "shortname", "name")

# ``from_csv`` cannot distinguish missing cells from empty ones, so cells are parsed with a regex: an
# optional quoted section (running to the end of the line if unterminated), followed by unquoted text.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*)'
_QUOTED_CELL_PATTERN = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files as numbered lines. ``list_id`` increases with upload time, so the latest upload takes precedence."""
    list_id = "shiftleft(unix_seconds(_metadata.file_modification_time), 30) + pmod(hash(_metadata.file_path), 1 << 30)"
    text = F.regexp_replace("value", r"^\uFEFF|\r?\n\z", "")
    files = spark.read.text(path, wholetext=True)
    lines = files.select(
        F.expr(list_id).alias("list_id"), F.posexplode(F.split(text, r"\r?\n"))
    )
    return lines.selectExpr("list_id", "pos + 1 AS line_no", "col AS line_text")


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(content, F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(cell)


def parse_lists(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` (``header``, ``skipped`` or ``ok``) and parse ``ok`` lines into typed columns."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), "line_text"), F.lit(_CELL_AFTER_COMMA_PATTERN)
    )
    status = first_matching_rule(
        header=(F.col("line_no") == 1)
        & F.lower(F.get("_cells", 0)).isin(*HEADER_NAMES),
        skipped="size(_cells) < 2",
        ok="true",
    )
    classified = with_columns_evaluated_once(
        lines, _cells=F.transform(cells, _unquote)
    ).withColumn("status", status)
    name, version, tolerance = (
        F.when(F.col("status") == "ok", strip(F.get("_cells", index)))
        for index in range(3)
    )
    return classified.select(
        *lines.columns,
        "status",
        name.alias("short_name"),
        version.alias("version_id"),
        parse_int(tolerance).alias("tolerance"),
        (
            (F.coalesce(tolerance, F.lit("")) != "") & parse_int(tolerance).isNull()
        ).alias("bad_tolerance"),
    )
