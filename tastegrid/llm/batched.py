"""Applies a lightweight per-document Python function over Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_row_udf(
    func: Callable, return_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF of SQL type ``return_type``, converting one row at a time to Python objects."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return arrow_udf(process_batch, return_type)(*input_cols)
