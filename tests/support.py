"""Builders for small test tables and brute-force reference implementations of interval operations."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import groupby
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lacuna.plain_sql import plain_sql
from lacuna.storage.state import StateStore

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
INTERVAL_SCHEMA = "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"

# 30 seconds before the spring-forward DST transition in the test session's time zone.
ORIGIN = datetime(2024, 3, 10, 1, 59, 30)

at = datetime.fromisoformat


def timestamp_at_second(offset):
    return ORIGIN + timedelta(seconds=offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples and a DDL schema, filling missing trailing values with null."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in (column.split() for column in schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def read_table(folder, name):
    """Read a Parquet table as a list of records with attribute access."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def make_queue_body(payload):
    return json.dumps({"Message": payload})


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_reference_sql(folder, query):
    """Run a query's reference SQL in DuckDB and return records with attribute access."""
    relation = connect_duckdb(folder).sql(plain_sql(query))
    return [
        SimpleNamespace(**dict(zip(relation.columns, row)))
        for row in relation.fetchall()
    ]


def normalize_records(records):
    """Convert mappings to a multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            (name, f"{value:.12g}" if isinstance(value, float) else value)
            for name, value in record.items()
        )
        for record in records
    )


def collect_row_counts(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def capture_return_values(monkeypatch, module, name):
    """Spy on a module's function and return a list that records its subsequent return values."""
    original, results = getattr(module, name), []

    def spy(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        return result

    monkeypatch.setattr(module, name, spy)
    return results


def crash_once(monkeypatch, after_commit):
    """Make the next update of any StateStore raise just before or just after it commits."""
    original_update = StateStore.update

    def failing_update(*args):
        monkeypatch.setattr(StateStore, "update", original_update)
        if after_commit:
            original_update(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(StateStore, "update", failing_update)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def random_intervals(rng, count, span=400, lengths=(1, 1, 2, 3, 5, 8, 40)):
    """Generate whole-second intervals skewed towards one key, including nested and adjacent intervals."""
    keys = rng.choices(["hot", "warm", "cold"], [12, 3, 1], k=count)
    starts = [rng.randrange(span) for _ in keys]
    return [
        (
            key,
            timestamp_at_second(start),
            timestamp_at_second(start + rng.choice(lengths)),
        )
        for key, start in zip(keys, starts)
    ]


def random_disjoint_intervals(rng, span=400):
    """Generate whole-second intervals that may be adjacent but do not overlap within a key."""
    rows = []
    for key, count in [("hot", 70), ("warm", 12), ("lone", 3)]:
        boundaries = sorted(rng.sample(range(span), count))
        rows += [
            (key, timestamp_at_second(start), timestamp_at_second(end))
            for start, end in zip(boundaries, boundaries[1:])
            if rng.random() < 0.6
        ]
    return rows


def count_covered_seconds(intervals):
    """Count the intervals covering each (key, second) pair."""
    return Counter(
        (key, offset)
        for key, start, end, *_ in intervals
        for offset in range(
            int((start - ORIGIN).total_seconds()), int((end - ORIGIN).total_seconds())
        )
    )


def merge_labelled_seconds(labels):
    """Merge a mapping from (key, second) to label into maximal (key, start, end, label) intervals."""
    merged = Counter()
    indexed_seconds = enumerate(sorted(labels))
    for (key, _, label), run in groupby(
        indexed_seconds,
        lambda item: (item[1][0], item[1][1] - item[0], labels[item[1]]),
    ):
        offsets = [offset for _, (_, offset) in run]
        merged[
            key,
            timestamp_at_second(offsets[0]),
            timestamp_at_second(offsets[-1] + 1),
            label,
        ] += 1
    return merged


def merge_consecutive_seconds(covered_seconds):
    """Merge a set of (key, second) pairs into maximal (key, start, end) intervals."""
    return Counter(
        row[:3] for row in merge_labelled_seconds(dict.fromkeys(covered_seconds))
    )


def intervals_overlap(left, right):
    return left[0] == right[0] and left[1] < right[2] and right[1] < left[2]
