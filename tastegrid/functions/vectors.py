"""Column expressions for dense vectors stored as ``array<double>``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, greatest, lit, log1p, sqrt, zip_with


def vector_literal(values: Iterable[float]) -> Column:
    """Build a vector literal with no loss of precision."""
    return expr("array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")")


def log_compress(value: Column) -> Column:
    """Apply ``ln(1 + max(x, 0))`` to reduce the skew of long-tailed counts, lengths and areas."""
    return log1p(greatest(value, lit(0.0)))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the unnormalised inner product."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
