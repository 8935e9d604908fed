"""Reference DuckDB SQL for the corpus reports, used to verify results in tests. Not designed to scale."""

from importlib.resources import files


def load_statement(report_name: str) -> str:
    """Load the SQL statement for the named report."""
    return (files(__name__) / f"{report_name}.sql").read_text(encoding="utf-8")
