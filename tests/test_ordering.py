"""Test exact quantiles, running sums and distributed sums."""

from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.operators.ordering import with_running_sums
from tastegrid.operators.quantiles import compute_time_quantiles
from tests.helpers import collect_sorted_rows

QUANTILES = [0, 0.1, 0.5, 0.8, 1]
TIMESTAMP_CASES = {
    "one row": [5],
    "all equal": [1_000_000] * 50,
    "before and after 1970": Random(0).sample(range(-(10**15), 10**15), 101),
    "within one second": Random(1).choices(range(1_000_000), k=5000),
    "a third at one instant": [7] * 200 + Random(2).sample(range(-(10**9), 10**9), 400),
}


@pytest.mark.parametrize("micros", TIMESTAMP_CASES.values(), ids=TIMESTAMP_CASES)
def test_quantiles_interpolate_exactly(spark, micros):
    def compute_expected(quantile):
        sorted_micros, (lower, fraction) = sorted(micros), divmod(
            Fraction(str(quantile)) * (len(micros) - 1), 1
        )
        return sorted_micros[lower] + (
            fraction * (sorted_micros[lower + 1] - sorted_micros[lower])
            if fraction
            else 0
        )

    df = spark.createDataFrame(pa.table({"micros": micros})).selectExpr(
        "timestamp_micros(micros) as time"
    )
    assert compute_time_quantiles(df, "time", QUANTILES) == list(
        map(compute_expected, QUANTILES)
    )


def test_quantiles_of_all_null_column_are_none(spark):
    assert compute_time_quantiles(
        spark.sql("select timestamp(null) as time"), "time", [0.5]
    ) == [None]


def test_running_sums_continue_across_buckets_and_reset_per_key(spark):
    df = spark.range(100).selectExpr("id % 2 as key", "id")
    running_sums_df = with_running_sums(
        df, {"total": "id"}, ["key"], "id div 7", ["id"]
    )
    expected = [
        (key, *pair)
        for key in (0, 1)
        for pair in zip(range(key, 100, 2), accumulate(range(key, 100, 2)))
    ]
    assert collect_sorted_rows(running_sums_df) == expected
