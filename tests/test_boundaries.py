"""Test each job's boundary conditions and tie-breaking against hand-computed results."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import unix_seconds
from tastegrid.plans import diagnostics, serving
from tastegrid.sources.dataset import Dataset
from tastegrid.sources.tables import SCHEMAS, local_table
from tastegrid.streaming.monitoring import stream_list_hits
from tastegrid.streaming.serving import stream_recommend_requests
from tests.helpers import collect_sorted_rows

# Both towers return their single input unchanged, so score = ln(1 + user's mean size) * ln(1 + item size).
MODEL_TABLES = {
    "model_features": [("size", 0, 0.0, 1.0)],
    "model_weights": [
        (tower, layer, 0, 0.0, [1.0]) for tower in ("user", "item") for layer in (1, 2)
    ],
    "item_features": [("a", "1"), ("b", "2"), ("c", "3"), ("d", "3"), ("e", "9")],
}


def make_timestamp(days: int, seconds: int = 0) -> datetime:
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days, seconds)


def reviews(*rows) -> list[tuple]:
    return [
        (f"r{i}", user, item, float(stars), f"{timestamp:%F %T}")
        for i, (user, item, stars, timestamp) in enumerate(rows)
    ]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(**rows_by_table) -> str:
        for name, rows in (MODEL_TABLES | rows_by_table).items():
            schema = SCHEMAS.get(name, "business_id string, size string")
            local_table(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_early_stopping_triggers_after_three_epochs_without_strict_improvement(
    spark, tables
):
    losses_by_run = {
        "tie": [3, 2, 2, 2 - 1e-12, 5, 1],
        "short": [3, 2, 4, 4],
        "gaps": [3, math.nan, 4, None, 4, 2],
    }
    rows = [
        (run, epoch, "validation", 0, 1, loss)
        for run, losses in losses_by_run.items()
        for epoch, loss in enumerate(losses, 1)
    ]
    data_dir = tables(batch_losses=[*rows, ("none", 1, "train", 0, 1, 1.0)])
    assert collect_sorted_rows(diagnostics.early_stopping_epoch(spark, data_dir)) == [
        ("gaps", 6, 6, 2, False),
        ("none", None, None, None, False),
        ("short", 4, 2, 2, False),
        ("tie", 5, 2, 2, True),
    ]


def test_training_log_contains_every_fiftieth_batch_and_row_weighted_epoch_means(
    spark, tables
):
    batches = [
        (1, 0, 3, 1.0),
        (1, 0, 3, 1.0),
        (1, 49, 1, 5.0),
        (1, 50, 9, None),
        (2, 0, 1, 0.5),
        (2, 51, 1, math.inf),
    ]
    data_dir = tables(
        batch_losses=[("run", epoch, "train", *rest) for epoch, *rest in batches]
    )
    assert collect_sorted_rows(
        diagnostics.training_log(spark, data_dir), "tag", "step", "value"
    ) == [
        ("loss/train", 1, 2),
        ("loss/train", 2, None),
        ("loss/train_step", 0, 1),
        ("loss/train_step", 50, None),
        ("loss/train_step", 52, 0.5),
    ]


def test_hits_are_attributed_only_within_thirty_days_after_serving(spark, tables):
    user_reviews = [
        ("a", 5, make_timestamp(0)),
        ("b", 5, make_timestamp(30)),
        ("c", 5, make_timestamp(30, 1)),
    ]
    user_reviews += [
        ("d", 2, make_timestamp(1)),
        ("e", 3, make_timestamp(0, 1)),
        ("e", 4, make_timestamp(9)),
    ]
    served_lists = [
        (1, "u", "ranker", make_timestamp(0), ["a", None, "a", "b", "c", "d", "e"])
    ]
    hits_df = stream_list_hits(
        spark,
        tables(
            served_lists=served_lists,
            reviews=reviews(*(("u", *row) for row in user_reviews)),
        ),
    )
    assert collect_sorted_rows(
        hits_df.withColumn("first_liked_at", unix_seconds("first_liked_at"))
    ) == [
        (1, 2, "u", "b", make_timestamp(30).timestamp(), 1),
        (1, 5, "u", "e", make_timestamp(0, 1).timestamp(), 2),
    ]


def test_recommendations_use_only_reviews_strictly_before_request_time(spark, tables):
    requests = [
        (list_id, "u", "ranker", timestamp, None)
        for list_id, timestamp in enumerate(
            [make_timestamp(1), make_timestamp(2), make_timestamp(2, 1)]
        )
    ]
    data_dir = tables(
        served_lists=requests,
        reviews=reviews(
            ("u", "a", 5, make_timestamp(1)), ("u", "e", 5, make_timestamp(2))
        ),
    )
    assert collect_sorted_rows(
        stream_recommend_requests(spark, data_dir, k=2),
        "list_id",
        "rank",
        "business_id",
        "score",
    ) == [
        (1, 1, "e", pytest.approx(math.log(2) * math.log(10))),
        (1, 2, "c", pytest.approx(math.log(2) * math.log(4))),
        (2, 1, "c", pytest.approx(math.log(6) * math.log(4))),
        (2, 2, "d", pytest.approx(math.log(6) * math.log(4))),
    ]


def test_requested_users_get_recommendations_or_no_profile_status(spark, tables):
    data_dir = tables(
        reviews=reviews(
            ("fan", "a", 3, make_timestamp(0)),
            ("critic", "a", 2, make_timestamp(0)),
            ("other", "a", 5, make_timestamp(0)),
        )
    )
    users_df = local_table(
        spark, [("fan",), ("fan",), ("Fan",), ("critic",), (None,)], "user_id string"
    )
    assert collect_sorted_rows(
        serving.recommend_for_users(
            spark, Dataset(data_dir, {"asking": users_df}), users="asking", k=1
        )
    ) == [
        ("Fan", 0, None, None, "no_profile"),
        ("critic", 0, None, None, "no_profile"),
        ("fan", 1, "e", pytest.approx(math.log(2) * math.log(10)), "served"),
    ]
