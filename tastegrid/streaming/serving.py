"""Streaming jobs for recommendation serving and incremental model training."""

from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.model import Progress
from tastegrid.operators.block_scan import Exclusions
from tastegrid.operators.changes import ReviewChanges, ReviewStore
from tastegrid.operators.examples import assign_epoch_positions, sample_triples
from tastegrid.operators.interactions import (
    filter_known_items,
    select_positive_rows,
    aggregate_history,
    with_label,
)
from tastegrid.operators.profiles import build_profiles_as_of
from tastegrid.operators.recommender import FeatureSpace, Recommender
from tastegrid.operators.sampling import NegativeSampler, index_items
from tastegrid.operators.skew import salted_join
from tastegrid.operators.training import train_epochs
from tastegrid.plans.inputs import InputTables, resolve_output_folder
from tastegrid.settings import K, TrainingSettings
from tastegrid.sources.dataset import Tables
from tastegrid.sources.progress import SavedRun
from tastegrid.sources.run_log import RunLog, new_run_id
from tastegrid.sources.stored_tables import KeyedTable
from tastegrid.sources.tables import local_table
from tastegrid.sources.workspace import materialize, new_folder, materialize_and_measure
from tastegrid.streaming.runner import Runner


def stream_recommend_requests(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    k: int = K,
    runner: Runner = Runner(),
) -> DataFrame:
    """Recommend ``k`` unseen restaurants per request in ``served_lists`` and write them idempotently to ``answers``.

    User profiles and excluded items are based only on reviews dated before the request. Returns ``list_id``,
    ``rank``, ``user_id``, ``business_id`` and ``score``. The reviews are read once, when the stream starts.
    """
    folder = resolve_output_folder(spark, output_dir, "answers")
    inputs = InputTables(spark, data)
    recommender = inputs.recommender(model_dir)
    answers_table = KeyedTable(spark, f"{folder}/answers", ["list_id"])
    history_table = KeyedTable(spark, new_folder(spark, "history"), ["user_id"])
    history_table.create(aggregate_history(inputs.labelled, "review_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = (
            batch_df.filter("user_id is not null")
            .selectExpr("list_id", "user_id", "served_at as as_of")
            .distinct()
        )
        new_requests = materialize(answers_table.without_stored(requests))
        reviews = materialize(
            history_table.read_for(new_requests.select("user_id"))
        ).dropna()
        profiles = build_profiles_as_of(
            new_requests.select("user_id", "as_of"), reviews, recommender.catalog
        )
        seen_items = reviews.groupBy("user_id", "business_id").agg(
            F.min("review_date").alias("since")
        )
        queries = new_requests.join(
            materialize(recommender.model.scaler.transform(profiles)),
            ["user_id", "as_of"],
        )
        recommendations = recommender.top_k(
            queries, k, Exclusions(seen_items, shared=True)
        )
        answers_table.merge(
            recommendations.select(
                "list_id", "rank", "user_id", "business_id", "score"
            ),
            batch_id=batch_id,
        )

    return runner.keep(
        answers_table, runner.read(spark, data, "served_lists"), folder, process_batch
    )


def stream_model_updates(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(
        learning_rate=1e-4, batch_size=256, epochs=3
    ),
    runner: Runner = Runner(),
) -> DataFrame:
    """Incrementally train a saved model on incoming reviews, publishing a version per batch with new training data.

    Each batch trains for ``settings.epochs`` on its new positives, with profiles built from the initial snapshot and
    the feed so far; duplicate and stale records are skipped. Each folder in ``versions`` holds the full model artifacts
    and optimiser state, and passing ``versions`` itself as ``model_dir`` loads the latest version. Returns one row
    per version, with the losses of its first and last epoch.
    """
    folder = resolve_output_folder(spark, output_dir, "model-updates")
    inputs = InputTables(spark, data)
    base_recommender = inputs.recommender(model_dir)
    # Avoid a broadcast, which would send the whole catalogue through the driver again for every batch.
    feature_space = FeatureSpace(
        replace(
            base_recommender.catalog,
            items=base_recommender.catalog.items.for_brief_use(),
        ),
        base_recommender.model.scaler,
    )
    item_index = materialize_and_measure(index_items(inputs.items)).for_brief_use()
    versions = SavedRun(spark, f"{folder}/versions")
    review_store = ReviewStore(folder, inputs.interactions)

    def update_model(changes: ReviewChanges, batch_id: int) -> None:
        latest_version = versions.latest()
        if latest_version and latest_version.facts["batch_id"] >= batch_id:
            return
        comparison_columns = ["review_id", "user_id", "business_id", "centered_rating"]
        changed_reviews = changes.changed.frame.join(
            changes.replaced, comparison_columns, "left_anti"
        )
        positives = materialize(
            filter_known_items(
                select_positive_rows(changed_reviews, inputs.rules.positive_threshold),
                inputs.items,
            )
        )
        active_users = materialize_and_measure(
            positives.select("user_id").distinct()
        ).for_brief_use()
        active_user_reviews = salted_join(
            changes.current, active_users, ["user_id"], "left_semi"
        )
        history = materialize(
            aggregate_history(
                with_label(active_user_reviews, inputs.rules.positive_threshold)
            )
        )
        sampler = NegativeSampler.build(history, item_index)
        if sampler.is_empty:
            return
        progress = (
            latest_version.progress
            if latest_version
            else Progress.of(base_recommender.model)
        )
        batch_settings = replace(settings, epochs=progress.epoch + settings.epochs)
        user_features = materialize_and_measure(
            feature_space.users(history)
        ).for_brief_use()
        triples = sample_triples(
            assign_epoch_positions(positives, batch_settings),
            sampler,
            user_features,
            feature_space.items,
            batch_settings,
        )
        with closing(triples), RunLog(
            spark, folder, new_run_id(f"batch-{batch_id}")
        ) as log:
            epochs = list(train_epochs(triples, progress, batch_settings, log))
        first_epoch, last_epoch = epochs[0], epochs[-1]
        metadata = {
            "batch_id": batch_id,
            "triples": last_epoch.examples,
            "first_loss": first_epoch.loss,
            "last_loss": last_epoch.loss,
        }
        with versions.saving(last_epoch.progress, **metadata) as version:
            Recommender(last_epoch.progress.model, base_recommender.catalog).export(
                version
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = review_store.changes(inputs.review_versions(batch_df).accepted)
        update_model(changes, batch_id)
        changes.merge(batch_id)

    runner.run(runner.read(spark, data, "review_feed"), folder, process_batch)
    version_history = versions.history(["triples", "step", "first_loss", "last_loss"])
    rows = [
        (version_number, *metrics)
        for version_number, metrics in enumerate(version_history, 1)
    ]
    return local_table(
        spark,
        rows,
        "version int, triples bigint, steps bigint, first_loss double, last_loss double",
    )
