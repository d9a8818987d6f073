"""Compare Spark results with DuckDB results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats may differ by ``tolerance``, but nulls must match."""
    left = _canonicalize_table(actual)
    right = _canonicalize_table(expected)
    assert left.column_names == right.column_names
    assert len(left) == len(right)
    for name in left.column_names:
        assert left[name].type == right[name].type, name
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(),
                right[name].to_numpy(),
                1e-9,
                tolerance,
                err_msg=name,
            )
        elif not left[name].equals(right[name]):
            assert left[name].to_pylist() == right[name].to_pylist(), name


def _canonicalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    tz_naive_types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    fields = list(zip(table.column_names, tz_naive_types))
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
