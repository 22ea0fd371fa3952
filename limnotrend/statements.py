"""Reference DuckDB SQL statements for validating job results on small datasets.

The statements are stored in ``sql`` folders next to the jobs and read the input tables by name. They
favour clarity over scalability. A ``${name}`` placeholder expands to the statement with that name.
"""

import re
from importlib.resources import files

_PACKAGES = ("limnotrend.plans", "limnotrend.streaming")


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively inline its dependencies as subqueries."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{render_statement(match[1])})",
                sql_file.read_text("utf-8"),
            )
    raise LookupError(f"There is no SQL statement named {name}.")
