"""Tests against hand-computed expected values, using CSV and JSON inputs as a user would supply them."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr, unix_seconds
from tastegrid.operators.profiles import build_mean_profiles
from tastegrid.plans.inputs import InputTables
from tastegrid.plans.preparation import split_summary
from tastegrid.sources.dataset import Dataset, ReviewRules
from tests.helpers import collect_sorted_rows

ITEMS_CSV = """business_id , pois_100_count,roads_100_len,water_100_area,name
b1,0,10,0,Alpha
b2,3,-4,0,"Beta, ""the best\"\"\"
b3,7,bad,0,Gamma
b4,1,25.0,0,Delta
b5,15,,0,Epsilon
"""
# (user_id, business_id, rating) for the first eleven days of 2020, then one review with an unparseable date.
REVIEWS = [
    ("u1", "b1", 5),
    ("u1", "b2", 3),
    ("u1", "b2", 4),
    ("u2", "b3", 4),
    ("u2", "b1", 2),
    ("u3", "b4", 1),
    ("u4", "b4", 5),
    ("u4", "b3", None),
    ("u1", "b3", 5),
    ("u2", "b1", 5),
    ("u1", "b9", 5),
    ("u2", "b4", 5),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> InputTables:
    input_dir = tmp_path_factory.mktemp("worked")
    dates = [*(f"2020-01-{day:02d} 00:00:00" for day in range(1, 12)), "junk"]
    columns = ("user_id", "business_id", "rating", "review_date")
    json_lines = (
        json.dumps(dict(zip(columns, (*review, date))))
        for review, date in zip(REVIEWS, dates)
    )
    (input_dir / "reviews.json").write_text("\n".join(json_lines))
    (input_dir / "items.csv").write_text(ITEMS_CSV)
    return InputTables(
        spark,
        {
            "reviews": input_dir / "reviews.json",
            "item_features": input_dir / "items.csv",
        },
    )


@pytest.fixture(scope="module")
def prepared(inputs):
    return inputs.training_data()


def collect_approx_by_key(df, value_col) -> dict:
    return {row[0]: pytest.approx(row[value_col], abs=1e-6) for row in df.collect()}


def test_cutoff_is_interpolated_after_dropping_unknown_items_and_invalid_dates(
    prepared,
):
    assert (
        prepared.split.cutoff
        == datetime(2020, 1, 8, 4, 48, tzinfo=UTC).timestamp() * 1_000_000
    )
    assert collect_sorted_rows(prepared.split.rows.groupBy("split").count()) == [
        ("test", 2),
        ("train", 8),
    ]


def test_profiles_average_raw_features_and_serving_uses_all_positive_reviews(
    inputs, prepared
):
    catalog = prepared.inputs.catalog
    assert catalog.features == ("pois_100_count", "roads_100_len", "water_100_area")
    train, serving = (
        collect_approx_by_key(build_mean_profiles(df, catalog), "raw")
        for df in (prepared.split.train, inputs.positives)
    )
    assert train == {"u1": [2, 0.666667, 0], "u2": [7, 0, 0], "u4": [1, 25, 0]}
    assert serving == {
        "u1": [3.25, 0.5, 0],
        "u2": [2.666667, 11.666667, 0],
        "u4": [1, 25, 0],
    }


def test_scaler_weights_items_by_review_count_and_scales_items_and_users(prepared):
    assert prepared.fitted_rows == 7
    assert prepared.inputs.scaler.mean == pytest.approx(
        (1.089231, 1.150555, 0), abs=1e-6
    )
    assert prepared.inputs.scaler.scale == pytest.approx(
        (0.816548, 1.354809, 1), abs=1e-6
    )
    assert collect_approx_by_key(prepared.inputs.items.frame, "vector")["b5"] == [
        2.061553,
        -0.849238,
        0,
    ]
    assert collect_approx_by_key(prepared.users.frame, "vector")["u1"] == [
        0.011489,
        -0.472192,
        0,
    ]


def test_only_unseen_test_positives_are_relevant(prepared):
    assert collect_sorted_rows(prepared.split.relevant) == [("u1", "b3")]
    assert collect_sorted_rows(
        prepared.split.evaluated_users, "user_id", "relevant"
    ) == [("u1", 1)]


def test_review_rules_apply_to_dataframe_inputs(spark, inputs, far_from_utc):
    reviews_df = inputs.reviews.withColumn(
        "review_date", expr("substr(review_date, 9, 2) || '/01/2020'")
    )
    rules = ReviewRules(positive_threshold=2, train_share=0.5, date_format="dd/MM/yyyy")
    dataset = Dataset(
        tables={"reviews": reviews_df, "item_features": inputs.item_table}, rules=rules
    )
    summary = (
        split_summary(spark, dataset)
        .withColumn("cutoff", unix_seconds("cutoff"))
        .first()
    )
    assert summary.cutoff == datetime(2020, 1, 5, 12, tzinfo=UTC).timestamp()
    assert (summary.train_rows, summary.train_positives, summary.test_positives) == (
        5,
        1,
        3,
    )
