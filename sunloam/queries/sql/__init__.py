"""Reference implementations of the queries in DuckDB SQL, used to test the Spark results.

Each file is named after its query, or after a step that several queries share, and is written for
clarity rather than scale. A ``$name`` placeholder expands to the statement with that name.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return a query's fully expanded SQL, which reads views named after the input tables."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{get_statement(match[1])})", template
    )
