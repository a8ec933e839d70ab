"""Every query with a plain SQL equivalent returns exactly the same rows as that SQL."""

import inspect

import pytest

from lacuna.jobs import queries as jobs
from lacuna.plain_sql import plain_sql
from lacuna.plans import queries as plans
from tests.support import normalize_records, run_reference_sql

QUERIES_WITH_SQL = [
    function
    for module in (plans, jobs)
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and plain_sql(function)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(query, run):
    assert run.rows
    assert normalize_records(row.asDict() for row in run.rows) == normalize_records(
        map(vars, run_reference_sql(run.folder, query))
    )
