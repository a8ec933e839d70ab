"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The statements document the queries and serve as test oracles. Each is named after its query and
stored in the ``sql`` folder next to it. In a statement, ``{{name}}`` includes another statement as a
subquery, and the uppercase functions are the macros defined below.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_FOLDERS = sorted(Path(__file__).parent.glob("*/sql"))

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"
_SQL_MACROS = {
    "OVERLAP": "($1.collection_id = $2.collection_id AND $1.start_ts < $2.end_ts AND $2.start_ts < $1.end_ts)",
    "LENGTH_US": "(epoch_us($1.end_ts) - epoch_us($1.start_ts))",
    "SHARED_US": "(epoch_us(least($1.end_ts, $2.end_ts)) - epoch_us(greatest($1.start_ts, $2.start_ts)))",
    "COVER_END": (
        "if($1 IS NULL, NULL, "
        "least(date_trunc('second', $1) + INTERVAL 1 SECOND, TIMESTAMP '9999-12-31 23:59:59.999999'))"
    ),
    "JSON_LIST": (
        "if(json_type(TRY_CAST($1 AS JSON), $2) = 'ARRAY', json_extract(TRY_CAST($1 AS JSON), $2 || '[*]'), NULL)"
    ),
    "UTC_TIME": (
        r"(WALL_TIME($1) - coalesce(TRY_CAST(ltrim(regexp_extract($1, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), "
        "INTERVAL 0 MINUTE))"
    ),
    "WALL_TIME": (
        f"if(regexp_full_match($1, '{_ISO_TIME_PATTERN}') AND $1 >= '0001', "
        r"TRY_CAST(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP), NULL)"
    ),
}


def plain_sql(query: Callable) -> str | None:
    """Return the fully expanded SQL for a query function, or ``None`` if it has no SQL equivalent."""
    folder = Path(inspect.getfile(query)).parent / "sql"
    if not (folder / f"{query.__name__}.sql").exists():
        return None
    statement = _load_sql_with_includes(query.__name__, [folder, *_SHARED_SQL_FOLDERS])
    for macro_name in _SQL_MACROS:
        statement = re.sub(rf"\b({macro_name})\(([^()]*)\)", _spell_out, statement)
    return statement


def _load_sql_with_includes(name: str, folders: list[Path]) -> str:
    path = next(path for folder in folders if (path := folder / f"{name}.sql").exists())
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_load_sql_with_includes(match[1], folders)})",
        path.read_text(),
    )


def _spell_out(call: re.Match) -> str:
    arguments = call[2].split(", ")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        _SQL_MACROS[call[1]],
    )
