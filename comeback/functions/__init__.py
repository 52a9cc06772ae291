"""Business rules and formulas as Spark SQL expressions.

Expressions are plain SQL strings, so they can be reused in `where`, `selectExpr` and `spark.sql`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept SQL."""
    return [expr(expression) for expression in expressions]


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"
