"""Column expressions that use only Spark built-in functions, with no Python UDFs.

Rules on fixed columns are written as SQL strings. A SQL string costs one JVM call, whereas each
``Column`` operator costs about a dozen, and nearly every job builds these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert a column name or SQL expression to a ``Column``; return a ``Column`` unchanged."""
    return expr(value) if isinstance(value, str) else value
