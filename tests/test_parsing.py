"""Test parsing of numbers, dates, CSV lines and JSON lines. The malformed inputs are synthetic."""

import csv
import io
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, unix_seconds
from tastegrid.functions.parsing import (
    split_csv,
    parse_utc_timestamp,
    to_number,
    utc_date,
)
from tastegrid.functions.scores import cross_entropy, pairwise_loss, sigmoid
from tastegrid.operators.catalog import profile_columns
from tastegrid.operators.interactions import to_interactions, with_label
from tastegrid.sources.feeds import parse_review_lines
from tests.helpers import collect_sorted_rows


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_to_number_parses_only_finite_decimals(spark):
    valid = {
        " 7 ": 7.0,
        "+3": 3.0,
        "-4.25": -4.25,
        "1.2e+03": 1200.0,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2f",
        "12,5",
        "0x10",
        "1e999",
        "7\n",
        "\t7",
        "٧",
        "-",
        ".",
    ]
    assert apply(spark, to_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_timestamps_are_parsed_strictly_as_utc(spark, far_from_utc):
    invalid = [
        None,
        "2021-06-05",
        "2019-02-30 12:00:00",
        "2021-6-5 1:02:03",
        "2021-06-05T01:02:03",
    ]
    invalid += [
        "2021-06-05 24:00:00",
        "2021-06-05 23:59:60",
        "0000-01-01 00:00:00",
        "2021-06-05 01:02:03\n",
    ]
    seconds = apply(
        spark,
        lambda text: unix_seconds(parse_utc_timestamp(text)),
        ["1970-01-02 00:00:01", *invalid],
    )
    assert seconds == [86_401, *[None] * len(invalid)]
    dates = apply(
        spark,
        lambda text: utc_date(parse_utc_timestamp(text)),
        ["1969-12-31 23:59:59", "2024-01-01 00:00:00"],
    )
    assert list(map(str, dates)) == ["1969-12-31", "2024-01-01"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_lines_round_trip(spark, quoting):
    records = [
        list(fields)
        for fields in product(
            ["", " a ", 'x,"y"', '"', '""', ",", "\\", "é" * 20_000], repeat=2
        )
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(spark, split_csv, buffer.getvalue().splitlines()) == records


def test_json_line_must_be_single_object_with_user_and_business_ids(spark):
    valid = '{"votes":{"user_id":"no"},"business_id":"\\u00e9","user_id":123456789012345678901234567890,"rating":1e0}'
    non_objects = [
        None,
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
    ]
    lines = [
        valid,
        '{"business_id":"b"}',
        '{"user_id":"u","business_id":null}',
        *non_objects,
    ]
    feed_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id bigint, raw_line string"
    )
    accepted_df, rejected_df = parse_review_lines(feed_df)
    interactions_df = to_interactions(accepted_df)
    assert collect_sorted_rows(interactions_df, "user_id", "business_id", "rating") == [
        ("123456789012345678901234567890", "é", 1.0)
    ]
    reasons = [
        reason for _, reason in collect_sorted_rows(rejected_df, "line_id", "reason")
    ]
    assert reasons == [
        "no_user_id",
        "no_business_id",
        *["not_an_object"] * len(non_objects),
    ]


def test_column_with_one_numeric_value_in_ten_thousand_is_not_a_feature(spark):
    columns = (
        "id as business_id",
        "if(id < 1, '1', 'x') as once",
        "if(id < 2, '1', null) as twice",
        "0D as constant",
    )
    assert profile_columns(spark.range(10_000).selectExpr(*columns)).features == (
        "twice",
        "constant",
    )


@pytest.mark.parametrize(
    "date",
    ["'2020-01-02 00:00:00'", "timestamp_ntz'2020-01-02 00:00:00'", "date'2020-01-02'"],
)
def test_to_interactions_accepts_preprocessed_reviews(spark, far_from_utc, date):
    reviews_df = spark.sql(
        f"select 5 as user_id, 6 as business_id, 1 as centered_rating, {date} as review_date"
    )
    interactions_df = with_label(to_interactions(reviews_df), 0).withColumn(
        "review_date", unix_seconds("review_date")
    )
    assert collect_sorted_rows(interactions_df) == [
        (None, "5", "6", 3.0, 1.0, 1_577_923_200, 1)
    ]


def test_probabilities_and_losses_are_finite_for_extreme_scores(spark):
    scores = [-1e300, 0.0, 1e300]
    assert apply(spark, sigmoid, scores, "double") == [0.0, 0.5, 1.0]
    assert apply(spark, pairwise_loss, scores, "double") == pytest.approx(
        [18.420681, 0.693147, 0], abs=1e-6
    )
    losses = apply(
        spark, lambda score: cross_entropy(score, lit(1), lit(0)), scores, "double"
    )
    assert losses == pytest.approx([1e300, 0.693147, 0], abs=1e-6)
