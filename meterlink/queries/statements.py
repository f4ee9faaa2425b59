"""Reference DuckDB SQL for each query's expected result, written for clarity rather than speed."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEFINITIONS_FILE = "shared_definitions.sql"


def with_shared_definitions(select_sql: str) -> str:
    """Prepend the shared definitions to a ``SELECT`` to form a complete statement."""
    return f"{(_SQL_DIR / _DEFINITIONS_FILE).read_text('utf-8')}\nSELECT * FROM (\n{select_sql})"


def load_statements() -> dict[str, str]:
    """Load the SQL statements by query name. Each expects its input tables as same-named views."""
    return {
        file.name.removesuffix(".sql"): with_shared_definitions(file.read_text("utf-8"))
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _DEFINITIONS_FILE
    }
