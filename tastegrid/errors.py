"""Exception type and validation helper for invalid job inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a table, saved model or setting is invalid. The message explains what to fix."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``InputError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(f"{table} lacks the column(s): {', '.join(missing)}")
