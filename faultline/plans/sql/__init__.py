"""Reference implementations in DuckDB SQL, one file per query, used by the tests to verify results.

The SQL favors readability over scalability. The ``$name`` macro expands to the common table
expressions (CTEs) in ``shared/name.sql``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_FOLDER = files(__name__)


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    paths = sorted(
        (path for path in directory.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def expand_macros(sql: str) -> str:
    """Recursively replace each ``$name`` macro with its shared CTEs."""
    return re.sub(
        r"\$(\w+)",
        lambda match: expand_macros(
            _read_sql_files(_FOLDER / "shared")[match[1]]
        ).strip(),
        sql,
    )


def load_statements() -> dict[str, str]:
    """Load all reference SQL statements with macros expanded, keyed by query name."""
    return {name: expand_macros(sql) for name, sql in _read_sql_files(_FOLDER).items()}
