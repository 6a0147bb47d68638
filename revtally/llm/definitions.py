"""DuckDB SQL reference implementations, used to validate the corpus jobs independently."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which references the input tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
