"""Reference implementations of the exact queries in plain DuckDB SQL, to test against.

Each SQL file is named after its query and stored in the `sql` directory next to the query's module.
The SQL favors clarity over scalability and may use the shared definitions in
`plans/sql/definitions.sql`. Run it with the time zone set to UTC.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS = Path(__file__).parent / "plans" / "sql" / "definitions.sql"


def get_plain_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, if any. It reads from views named after the input tables."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_definitions(path.read_text()) if path.exists() else None


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions to a SQL statement."""
    return f"{_DEFINITIONS.read_text()}SELECT * FROM (\n{statement}\n)"
