"""Reference DuckDB SQL for validating corpus query results on small data, as far as plain SQL can express them."""

from importlib.resources import files


def load_sql_statement(name: str) -> str:
    """Load a statement from the ``sql`` directory. Statements reference the corpus tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
