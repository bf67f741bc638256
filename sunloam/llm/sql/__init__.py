"""Reference DuckDB SQL for some corpus queries, used by the tests to verify their results."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the reference SQL for the named query. It reads from a ``documents`` view."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
