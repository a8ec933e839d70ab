"""Strict parsers for JSON documents and user-entered text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst inlines a projected expression into every filter it pushes down, but it cannot push
    a filter through a generator.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(F.struct(*fields))))


def with_parsed_json(
    rows: DataFrame, output_col: str, text: str, schema: str
) -> DataFrame:
    """Parse the JSON object in column ``text`` into a struct. Malformed JSON yields null, never a partial result.

    A field that does not match ``schema`` becomes null without affecting the other fields.
    """
    # Spark ignores anything after the first JSON value. Wrap the input in an array with a checksum sentinel,
    # which is the second element only if the input is exactly one value.
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"parts":['),
        text,
        F.lit(',{"_seal":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    parts_type = f"array<struct<{schema}, _seal bigint>>"
    parsed = with_columns_evaluated_once(
        rows,
        **{
            output_col: F.from_json(
                wrapped_json, f"parts {parts_type}, _broken string", _STRICT_JSON
            )
        },
    )
    # Reparse records that from_json marked as corrupt as a variant, which only requires valid syntax.
    fallback_parts = F.try_variant_get(
        F.try_parse_json(f"{output_col}._broken"), "$.parts", parts_type
    )
    parts = F.when(
        F.col(f"{output_col}._broken").isNull(), F.col(f"{output_col}.parts")
    ).otherwise(fallback_parts)
    validated_struct = F.when(
        F.get(output_col, 1)["_seal"] == checksum, F.get(output_col, 0)
    )
    return with_columns_evaluated_once(parsed, **{output_col: parts}).withColumn(
        output_col, validated_struct
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def parse_int(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Return null for any other input."""
    return F.regexp_substr(text, F.lit(r"^[+-]?[0-9]+\z")).try_cast("int")


def cause_of(reason: Column | str) -> Column:
    """Extract the text before a reason's first colon, trimming spaces and lowercasing ASCII letters only."""
    return F.translate(
        F.trim(F.substring_index(reason, ":", 1)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def first_matching_rule(**rules: Column | str) -> Column:
    """Return the name of the first rule whose condition (a Column or SQL expression) is true, otherwise null."""
    return F.coalesce(
        *[
            F.when(F.expr(condition) if isinstance(condition, str) else condition, name)
            for name, condition in rules.items()
        ]
    )
