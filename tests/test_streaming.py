"""Streaming jobs match their reference SQL regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastegrid.plans import serving, serving_sql
from tastegrid.sources.artifacts import load_model
from tastegrid.sources.commits import CommitLog
from tastegrid.sources.dataset import Dataset
from tastegrid.sources.stored_tables import KeyedTable
from tastegrid.streaming import results_sql
from tastegrid.streaming.ingestion import (
    stream_geo_features,
    stream_interactions,
    stream_user_profiles,
)
from tastegrid.streaming.monitoring import (
    stream_epoch_loss,
    stream_list_hits,
    stream_model_monitor,
)
from tastegrid.streaming.runner import Runner
from tastegrid.streaming.serving import stream_model_updates, stream_recommend_requests
from tests.compare import assert_same_rows, run_sql
from tests.helpers import (
    read_input,
    collect_sorted_rows,
    stop_at_commit,
    replace_column,
    create_data_folder,
)

# job: (reference SQL, streaming source tables, last table written in each micro-batch)
STREAMING_JOBS = {
    stream_interactions: (results_sql.LATEST_REVIEWS, ["review_feed"], "interactions"),
    stream_user_profiles: (results_sql.CURRENT_PROFILES, ["review_feed"], "reviews"),
    stream_geo_features: (
        results_sql.STREAMED_SURROUNDINGS,
        ["business_feed"],
        "geo_features",
    ),
    stream_recommend_requests: (
        results_sql.REQUEST_RESPONSES,
        ["served_lists"],
        "answers",
    ),
    stream_model_monitor: (results_sql.DAILY_METRICS, ["review_feed"], "daily_metrics"),
    stream_list_hits: (results_sql.LIST_HITS, ["served_lists", "reviews"], "hits"),
    stream_epoch_loss: (results_sql.EPOCH_LOSSES, ["batch_losses"], "epoch_losses"),
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.__name__
)


def write_file_atomically(data_dir: str, table_name: str, part_no: int, rows) -> None:
    """Write a Parquet part file atomically, as the streaming file source requires."""
    pq.write_table(rows, Path(data_dir) / "incoming")
    (Path(data_dir) / "incoming").rename(
        Path(data_dir) / f"{table_name}.parquet" / f"part-{part_no}.parquet"
    )


@parametrize_streaming_jobs
def test_single_batch_matches_reference_sql(spark, sample_data, job):
    assert_same_rows(
        job(spark, sample_data), run_sql(STREAMING_JOBS[job][0], sample_data)
    )


@parametrize_streaming_jobs
def test_records_are_processed_exactly_once_across_restarts(
    spark, awkward_data, far_from_utc, tmp_path, job
):
    sql, source_names, last_sink = STREAMING_JOBS[job]
    inputs = {name: read_input(awkward_data, name) for name in source_names}
    output_dir = tmp_path / "output"
    data = create_data_folder(
        awkward_data,
        tmp_path / "data",
        **{name: rows[0::2] for name, rows in inputs.items()},
    )
    job(spark, data, output_dir=output_dir)

    for name, rows in inputs.items():
        write_file_atomically(data, name, 1, rows[1::2])
    for committed in (False, True):
        with stop_at_commit(f"/{last_sink}/", committed), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, data, output_dir=output_dir)

    assert_same_rows(
        job(spark, data, output_dir=output_dir), run_sql(sql, awkward_data)
    )


@pytest.mark.parametrize(
    "job",
    [stream_recommend_requests, stream_geo_features],
    ids=lambda job: job.__name__,
)
def test_stream_matches_reference_sql_without_broadcast(
    spark, awkward_data, as_if_large, job
):
    assert_same_rows(
        job(spark, awkward_data), run_sql(STREAMING_JOBS[job][0], awkward_data)
    )


@parametrize_streaming_jobs
def test_stream_started_on_empty_directory_matches_reference_sql(
    spark, awkward_data, tmp_path, job
):
    sql, source_names, _ = STREAMING_JOBS[job]
    inputs = {name: read_input(awkward_data, name) for name in source_names}
    empty_data = create_data_folder(
        awkward_data,
        tmp_path / "no rows",
        **{name: rows[:0] for name, rows in inputs.items()},
    )
    for name in source_names:
        (tmp_path / f"{name}.parquet").mkdir()
    data = Dataset(
        awkward_data, {name: tmp_path / f"{name}.parquet" for name in source_names}
    )
    assert_same_rows(
        job(spark, data, output_dir=tmp_path / "output"), run_sql(sql, empty_data)
    )
    for name, rows in inputs.items():
        write_file_atomically(tmp_path, name, 0, rows)
    assert_same_rows(
        job(spark, data, output_dir=tmp_path / "output"), run_sql(sql, awkward_data)
    )


def test_model_updates_reduce_loss_on_new_data(spark, sample_data):
    (version,) = stream_model_updates(spark, sample_data).collect()
    assert version.last_loss < version.first_loss


def test_every_streamed_line_is_counted_or_rejected(spark, awkward_data, tmp_path):
    lines = read_input(awkward_data, "review_feed")
    data = create_data_folder(awkward_data, tmp_path / "data", review_feed=lines[0::3])
    for part_no in (1, 2):
        write_file_atomically(data, "review_feed", part_no, lines[part_no::3])
    accepted_rows = stream_interactions(
        spark, data, output_dir=tmp_path, runner=Runner(files_per_batch=1)
    ).collect()
    rejected_table = KeyedTable(spark, f"{tmp_path}/rejected_review_lines", ["line_id"])
    assert rejected_table.log.latest().number == 3
    assert sum(
        row.deliveries for row in accepted_rows
    ) + rejected_table.read().count() == len(lines)


def test_polling_stream_processes_new_files_until_stopped(
    spark, awkward_data, tmp_path
):
    records = read_input(awkward_data, "batch_losses")
    data = create_data_folder(
        awkward_data, tmp_path / "data", batch_losses=records[0::2]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_epoch_loss, spark, data, runner=Runner(poll_seconds=1)
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_file_atomically(data, "batch_losses", 1, records[1::2])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_sql(results_sql.EPOCH_LOSSES, awkward_data))


def test_model_updates_publish_servable_versions_and_ignore_redelivered_lines(
    spark, awkward_data, tmp_path
):
    lines = read_input(awkward_data, "review_feed").sort_by("line_id")
    output_dir = tmp_path / "output"
    data = create_data_folder(awkward_data, tmp_path / "data", review_feed=lines[:60])
    with stop_at_commit("/versions/", sealed=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stream_model_updates(spark, data, output_dir=output_dir)
    write_file_atomically(data, "review_feed", 1, lines[60:])
    versions = collect_sorted_rows(
        stream_model_updates(spark, data, output_dir=output_dir)
    )
    write_file_atomically(
        data,
        "review_feed",
        2,
        replace_column(lines, "line_id", range(1000, 1000 + len(lines))),
    )

    assert (
        collect_sorted_rows(stream_model_updates(spark, data, output_dir=output_dir))
        == versions
    )
    assert [(version, steps) for version, _, steps, _, _ in versions] == [
        (1, 3),
        (2, 6),
    ]
    latest_path = CommitLog(spark, f"{output_dir}/versions").latest().path
    assert (
        0
        < np.abs(
            load_model(spark, latest_path).weights - load_model(spark, data).weights
        ).max()
        < 0.01
    )
    updated_data = create_data_folder(
        awkward_data,
        tmp_path / "updated",
        model_weights=read_input(latest_path, "model_weights"),
    )
    recommendations_df = serving.recommend_all_users(
        spark, data, model_dir=output_dir / "versions"
    )
    assert_same_rows(
        recommendations_df, run_sql(serving_sql.RECOMMENDATIONS, updated_data)
    )
