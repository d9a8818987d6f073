"""Test keyed tables and their merge jobs under retries and interruptions."""

import pytest
from tastegrid.sources import stored_tables
from tastegrid.sources.commits import CommitLog
from tastegrid.sources.stored_tables import KeyedTable
from tests.helpers import collect_sorted_rows, count_scanned_rows

MERGED_EMBEDDINGS_PATH = "item_embeddings.parquet/_merged"


def stringify_rows(df) -> list[str]:
    """Return the rows as sorted strings so that NaN values compare equal."""
    return sorted(map(repr, df.collect()))


def test_commits_are_visible_to_new_readers_and_conflicting_writes_fail(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    for commit_no in range(1, 12):
        with log.commit({"value": commit_no}):
            assert CommitLog(spark, str(tmp_path)).count() == commit_no - 1
    with pytest.raises(OSError, match="another job"), log.commit({"value": "slow"}):
        with CommitLog(spark, str(tmp_path)).commit({"value": "quick"}):
            pass
    assert [commit.note["value"] for commit in log.newest_first()] == [
        "quick",
        *range(11, 0, -1),
    ]


@pytest.mark.parametrize(
    ("rewrite_share", "last_over"), [(0, []), (100, [1])], ids=["rewritten", "folded"]
)
def test_merge_upserts_and_deletes_by_key_across_compaction(
    spark, tmp_path, monkeypatch, rewrite_share, last_over
):
    monkeypatch.setattr(stored_tables, "MOST_CHANGE_SETS", 2)
    monkeypatch.setattr(stored_tables, "REWRITE_SHARE", rewrite_share)
    table = KeyedTable(spark, str(tmp_path), ["key"])

    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key string, value int")

    table.merge(make_df(("a", 1), ("a", 2), ("b", 1), ("c", 1)), batch_id=0)
    table.merge(
        make_df(("a", 3), ("d", 1)), clear=make_df(("a", 0), ("b", 0)), batch_id=1
    )
    table.merge(make_df(("a", 99)), batch_id=1)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("c", 1), ("d", 1)]
    table.merge(make_df(("b", 2)), clear=make_df(("d", 0)), batch_id=2)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), ("c", 1)]
    table.merge(make_df(("c", None)), batch_id=3)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), ("c", None)]
    assert collect_sorted_rows(
        table.read_for(make_df(("c", 0), ("d", 0), ("b", 0)).select("key"))
    ) == [("b", 2), ("c", None)]
    assert [commit.note["over"] for commit in table.log.newest_first()] == [
        last_over,
        [1, 2],
        [1],
        [],
    ]
    assert table.read_initial().count() == 4


@pytest.mark.parametrize(("keys", "most_scanned"), [(0, 0), (1, 3000), (1000, 40_001)])
def test_selective_key_lookup_avoids_full_table_scan(
    spark, tmp_path, keys, most_scanned
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(40_000).selectExpr("id", "0 as version"))
    table.merge(spark.range(1).selectExpr("id", "1 as version"))
    matched_df = table.read_for(spark.range(keys))
    assert collect_sorted_rows(matched_df) == [
        (key, int(key == 0)) for key in range(keys)
    ]
    assert count_scanned_rows(matched_df) <= most_scanned + 1
