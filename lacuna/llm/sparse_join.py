"""Selective joins that use a bitmap prefilter to avoid shuffling wide rows that have no match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.lookup import lookup
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import is_small

# Maximum number of 64-bit words (one per row) in the broadcast bitmap, regardless of table size.
BITMAP_WORDS = 1 << 21


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    join_type: str,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Join materialized ``rows`` to a materialized ``table``, returning the same result as :func:`lookup`.

    If the table is too large to broadcast, a bitmap of its hashed join keys is broadcast instead. Rows whose
    bit is unset cannot match and skip the shuffle. At the default bitmap size, the false positive rate is under
    1% for a million keys and about 50% for a hundred million. This costs one extra scan of ``rows``.
    """
    if is_small(table):
        return lookup(rows, table, keys, join_type)
    key_hash = F.xxhash64(
        *[F.col(key).cast(dtype) for key, dtype in rows.select(*keys).dtypes]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(bitmap_words))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    word_bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("_bits")
    bitmap_df = materialize(table.groupBy(word_index.alias("_word")).agg(word_bits))
    probed_df = rows.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    may_match = F.getbit("_bits", bit_index).eqNullSafe(1)
    joined_df = lookup(
        probed_df.filter(may_match).select(*rows.columns), table, keys, join_type
    )
    if join_type in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        probed_df.filter(~may_match).select(*rows.columns), allowMissingColumns=True
    )
