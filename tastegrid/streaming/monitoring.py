"""Streaming jobs that monitor the deployed model, served recommendation lists and active training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tastegrid.functions.parsing import utc_date
from tastegrid.functions.scores import cross_entropy, sigmoid
from tastegrid.operators.embedding import score_with_model
from tastegrid.operators.interactions import (
    select_dated_positives,
    to_interactions,
    with_label,
)
from tastegrid.operators.run_history import distinct_batches, epoch_losses
from tastegrid.operators.served import PAIR_KEYS, explode_top_k_entries, match_entries
from tastegrid.plans.inputs import InputTables, resolve_output_folder
from tastegrid.settings import K
from tastegrid.sources.dataset import Dataset, Tables
from tastegrid.sources.stored_tables import KeyedTable
from tastegrid.sources.workspace import materialize, materialize_and_measure
from tastegrid.streaming.runner import Runner

DAILY_SUM_COLUMNS = ("lines", "scored", "positives", "probability_sum", "loss_sum")


def stream_model_monitor(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    runner: Runner = Runner(),
) -> DataFrame:
    """Score incoming reviews against the dump's profiles, and track calibration and loss by arrival date.

    ``daily_metrics`` stores running sums, so late data is added to its day's totals. Returns one row per
    ``received_day``: ``lines``, how many were ``scored``, their ``positives``, ``mean_probability`` and ``loss``.
    """
    folder = resolve_output_folder(spark, output_dir, "model-monitor")
    inputs = InputTables(spark, data)
    recommender = inputs.recommender(model_dir)
    table = KeyedTable(spark, f"{folder}/daily_metrics", ["received_day"])
    users = materialize_and_measure(recommender.inputs.users(inputs.positives))
    score, label = col("score"), col("label")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = inputs.review_lines(batch_df).accepted
        interactions_df = to_interactions(
            accepted, "received_at", date_format=inputs.rules.date_format
        )
        labelled_df = with_label(interactions_df, inputs.rules.positive_threshold)
        received_day = utc_date(col("received_at")).alias("received_day")
        incoming_df = materialize(
            labelled_df.select(received_day, "user_id", "business_id", "label")
        )
        scored_df = score_with_model(
            incoming_df, users, recommender.inputs.items, recommender.model
        ).select(
            "received_day",
            lit(1).alias("scored"),
            label.alias("positives"),
            sigmoid(score).alias("probability_sum"),
            cross_entropy(score, label, 1 - label).alias("loss_sum"),
        )
        metrics_df = incoming_df.selectExpr("received_day", "1 as lines").unionByName(
            scored_df, allowMissingColumns=True
        )
        table.merge(
            _aggregate_daily_sums(
                table.with_stored(materialize(_aggregate_daily_sums(metrics_df)))
            ),
            batch_id=batch_id,
        )

    daily_sums_df = runner.keep(
        table, runner.read(spark, data, "review_feed"), folder, process_batch
    )
    mean_exprs = (
        "try_divide(probability_sum, scored) as mean_probability",
        "try_divide(loss_sum, scored) as loss",
    )
    return daily_sums_df.selectExpr(
        "received_day", "lines", "scored", "positives", *mean_exprs
    )


def stream_list_hits(
    spark: SparkSession,
    data: Tables,
    *,
    output_dir: str | None = None,
    k: int = K,
    runner: Runner = Runner(),
) -> DataFrame:
    """Update ``hits`` with served recommendations that the user reviewed positively within the next 30 days.

    Either stream may arrive first or arbitrarily late, so both are persisted as tables. Each batch recomputes matches
    only for its affected (user, restaurant) pairs. Returns one row per matched ``list_id`` and ``rank``, with
    ``first_liked_at`` and the number of ``matches``.
    """
    folder = resolve_output_folder(spark, output_dir, "list-hits")
    rules = Dataset.of(data).rules
    entries = KeyedTable(spark, f"{folder}/entries", [*PAIR_KEYS, "list_id", "rank"])
    likes = KeyedTable(spark, f"{folder}/likes", [*PAIR_KEYS, "review_id"])
    hits = KeyedTable(spark, f"{folder}/hits", ["list_id", "rank"])
    lists_df = runner.read(spark, data, "served_lists").filter("user_id is not null")
    entries_df = explode_top_k_entries(lists_df, k).select(
        "list_id", "rank", *PAIR_KEYS, "served_at"
    )
    reviews_df = to_interactions(
        runner.read(spark, data, "reviews"), date_format=rules.date_format
    )
    likes_df = select_dated_positives(reviews_df, rules.positive_threshold)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        entries.merge(
            incoming_df.filter("list_id is not null").select(*entries_df.columns),
            batch_id=batch_id,
        )
        likes.merge(
            incoming_df.filter("list_id is null").select(*likes_df.columns),
            batch_id=batch_id,
        )
        affected_entries_df = materialize(
            entries.read_for(incoming_df.select(*PAIR_KEYS))
        )
        matching_likes_df = materialize(
            likes.read_for(affected_entries_df.select(*PAIR_KEYS))
        )
        hits.merge(
            match_entries(affected_entries_df, matching_likes_df), batch_id=batch_id
        )

    return runner.keep(
        hits,
        entries_df.unionByName(likes_df, allowMissingColumns=True),
        folder,
        process_batch,
    )


def stream_epoch_loss(
    spark: SparkSession,
    data: Tables,
    *,
    output_dir: str | None = None,
    runner: Runner = Runner(),
) -> DataFrame:
    """Update ``epoch_losses`` with each epoch's weighted loss and divergence flag across concurrent training runs.

    Spark's state store deduplicates batch records and holds the running sums. Returns ``batches``, ``examples``,
    ``loss`` and ``diverged`` per ``run_id``, ``epoch`` and ``phase``.
    """
    folder = resolve_output_folder(spark, output_dir, "epoch-losses")
    table = KeyedTable(spark, f"{folder}/epoch_losses", ["run_id", "epoch", "phase"])
    losses_df = epoch_losses(distinct_batches(runner.read(spark, data, "batch_losses")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store updates only when a batch is computed, so materialize it even if it is already committed.
        table.merge(materialize(batch_df), batch_id=batch_id)

    return runner.keep(table, losses_df, folder, process_batch, mode="update")


def _aggregate_daily_sums(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("received_day").agg(
        *(expr(f"coalesce(sum({name}), 0) as {name}") for name in DAILY_SUM_COLUMNS)
    )
