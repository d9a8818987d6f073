import pytest
from pyspark.sql.functions import xxhash64

from tastegrid.llm.sieve import prefilter_by_key
from tastegrid.session import BROADCAST_BYTES_KEY
from tastegrid.sources.workspace import measure_size
from tests.helpers import session_settings
from tests.llm.corpus import table

MEMBERS, OTHERS = 4000, 40_000


def create_hashed_keys(spark, num_rows):
    return spark.range(0, num_rows, 1, 2).withColumn("key", xxhash64("id"))


@pytest.mark.parametrize(
    ("limit", "passing_share"), [(1 << 20, 0.01), (16_000, 0.06), (0, 1)]
)
def test_prefilter_has_no_false_negatives_at_any_size(spark, limit, passing_share):
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        filtered_df = prefilter_by_key(
            create_hashed_keys(spark, MEMBERS + OTHERS),
            measure_size(create_hashed_keys(spark, MEMBERS)),
            "key",
        )
        ids = sorted(filtered_df.toArrow()["id"].to_pylist())
    assert ids[:MEMBERS] == list(range(MEMBERS)) and len(set(ids)) == len(ids)
    assert len(ids) - MEMBERS <= passing_share * OTHERS


def test_handles_edge_case_rows(spark):
    keys = [None, 0, -1, -1, -(2**63), 2**63 - 1]
    df = table(
        spark,
        [(key, "own", "own") for key in keys],
        "key long, _word string, _bits string",
    )
    filtered_df = prefilter_by_key(df, measure_size(df.select("key")), "key")
    assert sorted(filtered_df.collect()) == [
        (key, "own", "own") for key in sorted(keys[1:])
    ]
    assert (
        prefilter_by_key(df, measure_size(df.select("key").limit(0)), "key").collect()
        == []
    )
