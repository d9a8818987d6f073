"""Test reading raw, user-supplied dumps and exports. The malformed lines are synthetic."""

import json
from dataclasses import replace

import pytest
from tastegrid.plans.inputs import InputTables
from tastegrid.sources.dataset import Dataset, ReviewRules
from tastegrid.sources.feeds import parse_review_lines
from tastegrid.sources.tables import SCHEMAS, local_table, read_table
from tests.helpers import collect_sorted_rows, session_settings

VALID_JSON_LINE = '{"user_id":"u","business_id":"b"}'
BUSINESSES = [
    {
        "business_id": "diner",
        "latitude": 1,
        "longitude": 2,
        "categories": "Restaurants, bars",
    },
    {"business_id": "pub", "latitude": "1.1", "longitude": 2, "categories": " BARS "},
    {"business_id": "unvisited", "latitude": 1.2, "longitude": 2, "categories": "Bars"},
    {"business_id": "nowhere", "latitude": None, "longitude": 2, "categories": "Bars"},
    {"business_id": "shop", "latitude": 1, "longitude": 2, "categories": "Crowbars"},
]
REVIEWS = [
    {
        "user_id": user,
        "business_id": business,
        "stars": stars,
        "date": f"2020-01-0{day} 00:00:00",
    }
    for day, (user, business, stars) in enumerate(
        zip(
            ["a", "a", "b", None, "b", "b"],
            ["diner", "pub", "pub", "pub", "shop", "nowhere"],
            [5, "4", 1, 5, 5, 5],
        ),
        1,
    )
]


@pytest.fixture
def dumps(spark, tmp_path) -> Dataset:
    tables = {
        "map_features": local_table(
            spark, [(1, "pois", None, [[(2.0, 1.1)]])], SCHEMAS["map_features"]
        )
    }
    for name, records in (("businesses", BUSINESSES), ("reviews", REVIEWS)):
        tables[name] = tmp_path / f"{name}.json"
        tables[name].write_text("\n".join([*map(json.dumps, records), '{"cut": "off']))
    column_mapping = {"reviews": {"rating": "stars", "review_date": "date"}}
    return Dataset(
        None, tables, ReviewRules(categories=("restaurants", "bars")), column_mapping
    )


def test_malformed_line_cannot_escape_json_wrapper(spark):
    suffixes = [
        "",
        " ",
        '],"x":[1',
        '],"closed":true}',
        "]}",
        ",{}]}",
        f",{VALID_JSON_LINE}",
        ",",
        " x",
    ]
    lines = [
        *(VALID_JSON_LINE + suffix for suffix in suffixes),
        VALID_JSON_LINE[:-1] + ',"x":[1',
        "null",
        f"[{VALID_JSON_LINE}]",
    ]
    accepted_df, rejected_df = parse_review_lines(
        local_table(spark, list(enumerate(lines)), "line_id int, raw_line string")
    )
    assert collect_sorted_rows(accepted_df, "line_id") == [(0,), (1,)]
    assert set(collect_sorted_rows(rejected_df, "reason")) == {("not_an_object",)}


def test_json_reviews_support_string_and_centered_ratings(spark, tmp_path):
    ratings = [
        '"rating":"4"',
        '"rating":1',
        '"centered_rating":3',
        '"rating":"many"',
        '"rating":',
    ]
    lines = (
        f'{{"user_id":{i},"business_id":"b","review_date":null,{rating}}}'
        for i, rating in enumerate(ratings)
    )
    (tmp_path / "reviews.jsonl").write_text("\n".join(lines))
    interactions_df = InputTables(
        spark, {"reviews": tmp_path / "reviews.jsonl"}
    ).interactions
    expected = [("0", 4, 2), ("1", 1, -1), ("2", 5, 3), ("3", None, None)]
    assert (
        collect_sorted_rows(interactions_df, "user_id", "rating", "centered_rating")
        == expected
    )


def test_column_mapping_applies_to_parquet(spark, tmp_path):
    spark.sql(
        "select 'b' as id, 'Oslo' as city, 1D as lat, 9D as latitude"
    ).write.parquet(str(tmp_path / "rows"))
    column_mapping = {"businesses": {"business_id": "id", "latitude": "lat"}}
    data = Dataset(None, {"businesses": tmp_path / "rows"}, columns=column_mapping)
    assert collect_sorted_rows(
        read_table(spark, data, "businesses"), "business_id", "city", "latitude"
    ) == [("b", "Oslo", 1)]


def test_csv_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    for name, remark in (("plain", '"a, ""b"""'), ("broken", '"a\nb"')):
        lines = ["business_id,remark", *(f"{i},{remark}" for i in range(2000))]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        single_line_df = read_table(spark, {"items": tmp_path / "plain.csv"}, "items")
        multiline_df = read_table(spark, {"items": tmp_path / "broken.csv"}, "items")
        assert single_line_df.rdd.getNumPartitions() > 4
        assert collect_sorted_rows(single_line_df, "remark") == [('a, "b"',)] * 2000
        assert collect_sorted_rows(multiline_df, "remark") == [("a\nb",)] * 2000
