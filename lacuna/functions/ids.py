"""Column expressions for collection ids and the names derived from them.

An id has the form ``<short_name>___<version>``, with dots in the version replaced by underscores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between short name and version, and the suffix of every report file name.
SEPARATOR = "___"
REPORT_SUFFIX = "_filtered_time_gaps.csv"


def replace_dots(text: Column | str) -> Column:
    """Replace every dot in ``text`` with an underscore."""
    return F.replace(text, F.lit("."), F.lit("_"))


def raw_collection_id(short_name: Column | str, version: Column | str) -> Column:
    """Build the id in the producer format, preserving dots. Return null if either part is null."""
    return F.concat(short_name, F.lit(SEPARATOR), version)


def collection_id(short_name: Column | str, version: Column | str) -> Column:
    """Build the id used by requests and the registry, replacing dots in the version only."""
    return raw_collection_id(short_name, replace_dots(version))


def ingest_collection_id(short_name: Column | str, version: Column | str) -> Column:
    """Build the id used for granule ingestion, replacing dots in both the short name and the version."""
    return replace_dots(raw_collection_id(short_name, version))


def is_versioned(identifier: Column | str) -> Column:
    """Check whether the id can be split into a short name and a version."""
    return F.contains(identifier, F.lit(SEPARATOR))


def _extract_version(identifier: Column | str) -> Column:
    return F.when(
        is_versioned(identifier), F.substring_index(identifier, SEPARATOR, -1)
    )


def short_name_of(identifier: Column | str) -> Column:
    """Return the short name before the last separator, or null if there is no separator."""
    return F.left(
        identifier,
        F.length(identifier) - F.length(_extract_version(identifier)) - len(SEPARATOR),
    )


def version_of(identifier: Column | str) -> Column:
    """Return the dotted version, or null if there is no separator. Lossy: original underscores also become dots."""
    return F.replace(_extract_version(identifier), F.lit("_"), F.lit("."))


def extract_product(identifier: Column | str) -> Column:
    """Return the version-independent product name: the short name, or the full id if it is unversioned."""
    return F.coalesce(short_name_of(identifier), identifier)


def platform_of(identifier: Column | str) -> Column:
    """Return the platform prefix before the first underscore, or the full id if there is no underscore."""
    return F.substring_index(identifier, "_", 1)


def safe_key(identifier: Column | str) -> Column:
    """Replace each run of characters other than letters, numbers and underscores with a single underscore."""
    return F.regexp_replace(identifier, r"[^\p{L}\p{N}_]+", "_")


def report_file_name(short_name: Column | str, version: Column | str) -> Column:
    """Build the report file name from a short name and version."""
    return F.concat(short_name, F.lit("_"), replace_dots(version), F.lit(REPORT_SUFFIX))


def report_name(identifier: Column | str) -> Column:
    """Return the report file name for a collection id, or null if the id is unversioned."""
    return report_file_name(short_name_of(identifier), _extract_version(identifier))
