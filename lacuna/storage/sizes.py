"""DataFrame size estimates, used to decide whether to broadcast and whether skew is a risk."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

SMALL_INPUT_SETTING = "spark.lacuna.smallInputBytes"
# Alias that marks a table as unique on the join key, so that the join is known not to fan out.
ONE_ROW_PER_KEY = "one_row_per_key"

_SMALL_INPUT_BYTES = 8 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024
# The uncompressed size limit for a small input, as a multiple of the small input threshold.
_EXPANSION_FACTOR = 8
_FIELD_BYTES = 8
_FAN_OUT_NODE_PATTERN = re.compile(
    r"\bJoin (?!LeftSemi|LeftAnti)|\b(?:sequence|array_repeat|repeat)\("
)
_SCAN_NODE_PATTERN = re.compile(r"[ :+-]*(?:Project|Filter|Union|Relation)\b")

# Uncompressed sizes in bytes of recently measured small tables, keyed by semantic hash and on-disk size.
_size_cache: dict[tuple[int, int], int] = {}
_MAX_SIZE_CACHE_ENTRIES = 10_000


def input_bytes(rows: DataFrame) -> int:
    """Return the on-disk size of the largest source of ``rows``. Runs no job; an unknown size counts as very large."""
    return max(map(_stored_bytes, _get_plan_leaves(rows)))


def has_small_sources(rows: DataFrame) -> bool:
    """Return whether every source of ``rows`` is small on disk. This does not imply a low row count."""
    return input_bytes(rows) < _get_small_input_threshold(rows)


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan of ``rows`` contains only scans, filters, projections and unions."""
    return all(
        map(_SCAN_NODE_PATTERN.match, _get_analyzed_plan_text(rows).splitlines())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to process in one task or to broadcast.

    Small files can hold many rows, so their uncompressed size is measured and cached. A DataFrame that
    :func:`may_fan_out` never counts as small, although its materialized table can.
    """
    if not has_small_sources(rows) or may_fan_out(rows):
        return False
    limit = _EXPANSION_FACTOR * _get_small_input_threshold(rows)
    return all(
        _uncompressed_bytes(rows.sparkSession, source) < limit
        for source in _get_plan_leaves(rows)
    )


def may_fan_out(rows: DataFrame) -> bool:
    """Return whether a join or a generated sequence in the plan of ``rows`` could multiply the row count."""
    plan = _get_analyzed_plan_text(rows)
    return len(_FAN_OUT_NODE_PATTERN.findall(plan)) > plan.count(
        f"SubqueryAlias {ONE_ROW_PER_KEY}"
    )


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition mid-sized input across cores before expensive per-row work. Large input already has enough splits."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1
        and size_bytes < parallelism * _get_small_input_threshold(rows)
        else rows
    )


def _get_analyzed_plan_text(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().analyzed().toString()


def _get_plan_leaves(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _stored_bytes(source: JavaObject) -> int:
    return int(str(source.computeStats().sizeInBytes()))


def _uncompressed_bytes(spark: SparkSession, source: JavaObject) -> int:
    cache_key = source.semanticHash(), _stored_bytes(source)
    if (size_bytes := _size_cache.get(cache_key)) is None:
        source_df = DataFrame(
            spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                spark._jsparkSession, source
            ),
            spark,
        )
        size_bytes = (
            source_df.selectExpr(
                f"sum({_FIELD_BYTES} + {_fields_size_sql('', source_df.schema)})"
            ).collect()[0][0]
            or 0
        )
        if len(_size_cache) >= _MAX_SIZE_CACHE_ENTRIES:
            _size_cache.clear()
        _size_cache[cache_key] = size_bytes
    return size_bytes


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    return (
        " + ".join(
            _value_size_sql(
                f"{prefix}`{field.name.replace('`', '``')}`", field.dataType
            )
            for field in schema
        )
        or "0"
    )


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        size_sql = _fields_size_sql(f"{value_sql}.", data_type)
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({value_sql}, 0L, (size, item) -> size + {_value_size_sql('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        size_sql = f"octet_length(to_json({value_sql}))"
    else:
        return f"{_FIELD_BYTES}L"
    return f"{_FIELD_BYTES}L + coalesce({size_sql}, 0)"


def _get_small_input_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES)))
