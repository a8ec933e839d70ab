"""Read a corpus stored as a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _table_property(name: str, columns: str) -> property:
    return property(
        lambda corpus: corpus.spark.read.parquet(f"{corpus.folder}/{name}.parquet"),
        doc=f"The table {name}: {columns}.",
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, whose labels are reserved for model evaluation."""
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")


@dataclass(frozen=True)
class Corpus:
    """A corpus whose tables are stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    documents = _table_property("documents", "doc_id, text and source")
    labels = _table_property("labels", "doc_id and quality, 1 for good and 0 for bad")
    benchmark = _table_property("benchmark", "item_id and text")
    pages = _table_property("pages", "page_id, url and html")

    @property
    def training_labels(self) -> DataFrame:
        return self.labels.filter(~is_held_out())
