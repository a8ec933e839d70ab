"""A point-in-time archive snapshot, stored as a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lacuna import schemas
from lacuna.schemas import Table
from lacuna.storage.scratch import new_folder
from lacuna.storage.state import StateStore

# Query defaults for the current time and the time the gap table was stored.
AS_OF = datetime(2025, 7, 1)
GAPS_STORED_AT = datetime(2025, 5, 1)


def _table_property(table: Table) -> property:
    return property(lambda archive: archive.read(table), doc=f"The table {table.name}.")


@dataclass(frozen=True)
class Archive:
    """Reader for the tables at ``<folder>/<name>.parquet``, using explicit schemas."""

    spark: SparkSession
    folder: str

    collections = _table_property(schemas.COLLECTIONS)
    gaps = _table_property(schemas.GAPS)
    reasons = _table_property(schemas.REASONS)
    tolerances = _table_property(schemas.TOLERANCES)
    events = _table_property(schemas.GRANULE_EVENTS)
    topic_messages = _table_property(schemas.TOPIC_MESSAGES)
    queue_messages = _table_property(schemas.QUEUE_MESSAGES)
    catalog = _table_property(schemas.CATALOG_COLLECTIONS)
    pages = _table_property(schemas.GRANULE_PAGES)
    posts = _table_property(schemas.POST_REQUESTS)
    gets = _table_property(schemas.GET_REQUESTS)
    lists = _table_property(schemas.COLLECTION_LISTS)

    def location(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def fork_state(self) -> StateStore:
        """Create a state store in the shared folder, initialized from the core tables without modifying them."""
        store = StateStore(self.spark, new_folder(self.spark, "state"))
        store.snapshot().adopt(
            {table: self.location(table) for table in schemas.CORE_TABLES}
        )
        return store
