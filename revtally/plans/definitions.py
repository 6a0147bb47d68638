"""Reference DuckDB SQL for each job, used to verify results independently of the Spark code.

``sql/<name>.sql`` refers to the input tables by name. The queries favour readability over
performance. A ``-- uses: a, b as c`` directive includes other files as CTEs, in the order listed,
under their own names or an alias. An alias may shadow an input table.

Rates are truncated to one extra decimal place with integer division and then rounded, because
DuckDB divides decimals in floating point.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_reference_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Sketches and fitted models are verified separately."""
    return _get_sql_file(name).is_file()


def load_reference_sql(name: str) -> str:
    """Return a job's reference SQL as a single query, with its dependencies inlined as CTEs."""
    sql = _get_sql_file(name).read_text(encoding="utf-8")
    dependencies = [
        entry.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS MATERIALIZED (\n{load_reference_sql(names[0])})"
        for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def _get_sql_file(name: str) -> Traversable:
    return files(__package__) / "sql" / f"{name}.sql"
