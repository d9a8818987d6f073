"""Diagnostic jobs for a saved model's scores on reviewed user-item pairs and for the loss history of training runs.

Scores use train-period profiles. Reviews by users without a profile are excluded, and rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_format, expr, lit

from tastegrid.functions.parsing import utc_date
from tastegrid.functions.scores import cross_entropy, pairwise_loss
from tastegrid.operators.auc import exact_auc, sketched_auc
from tastegrid.operators.embedding import score_with_models, with_margins
from tastegrid.operators.ordering import with_random_draw
from tastegrid.operators.reshape import fill_missing_groups
from tastegrid.operators.run_history import (
    PATIENCE,
    distinct_batches,
    metric_series,
    stopping_points,
)
from tastegrid.operators.sampling import NegativeSampler, index_items
from tastegrid.plans.inputs import InputTables, resolve_output_folder
from tastegrid.settings import SEED
from tastegrid.sources.dataset import Tables
from tastegrid.sources.run_log import read_series, replace_runs
from tastegrid.sources.tables import read_table
from tastegrid.sources.workspace import materialize, materialize_and_measure

PERIODS = ("train", "test")


def roc_auc(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC of the review scores in each split.

    Returns ``positives``, ``negatives`` and ``auc`` per ``split``. The AUC is null if only one class is present.
    """
    report = exact_auc(_score_pairs_by_split(spark, data, model_dir), ["split"])
    return fill_missing_groups(
        report, "split", PERIODS, counts=["positives", "negatives"]
    )


def bce_loss(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the mean binary cross-entropy of the reviews in each split.

    Returns ``examples``, ``positives`` and ``loss`` per ``split``.
    """
    total_loss = F.sum(cross_entropy(col("score"), col("positives"), col("negatives")))
    num_examples = expr("sum(positives + negatives)")
    report = (
        _score_pairs_by_split(spark, data, model_dir)
        .groupBy("split")
        .agg(
            num_examples.alias("examples"),
            F.sum("positives").alias("positives"),
            (total_loss / num_examples).alias("loss"),
        )
    )
    return fill_missing_groups(
        report, "split", PERIODS, counts=["examples", "positives"]
    )


def bpr_loss(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Compute the mean BPR loss in each split, pairing every positive with one negative sampled as in training.

    Returns ``triples`` and ``loss`` per ``split``.
    """
    inputs = InputTables(spark, data)
    recommender, split = inputs.under_test(model_dir)
    sampler = NegativeSampler.build(
        split.train, materialize_and_measure(index_items(inputs.items))
    )
    positives = split.rows.filter("label = 1").select("split", "user_id", "business_id")
    scoring_args = (
        materialize_and_measure(recommender.inputs.users(split.train)),
        recommender.inputs.items,
        recommender.model,
    )
    triples = with_margins(
        sampler.sample(with_random_draw(positives, seed), range(1, 2)), *scoring_args
    )
    loss = avg(pairwise_loss(col("margin"))).alias("loss")
    report = triples.groupBy("split").agg(expr("count(*) as triples"), loss)
    return fill_missing_groups(report, "split", PERIODS, counts=["triples"])


def approx_monthly_auc(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None
) -> DataFrame:
    """Estimate the monthly AUC to within 0.003 from quantile sketches of the scores.

    Returns the exact ``positives`` and ``negatives`` and the estimated ``auc`` per ``review_month``.
    """
    recommender, split = InputTables(spark, data).under_test(model_dir)
    month = date_format(utc_date(col("review_date")), "yyyy-MM").alias("review_month")
    scored = recommender.score(
        split.rows.select("user_id", "business_id", "label", month), split.train
    )
    return sketched_auc(scored, ["review_month"])


def layer_ablation(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None
) -> DataFrame:
    """Ablate each map layer's features in turn, and report the test AUC and the change in scores.

    The layer 'none' is the unmodified baseline. All variants share one join and one pass. Returns ``auc`` and
    ``score_shift``, the mean absolute difference from the baseline score, per ``layer``.
    """
    recommender, split = InputTables(spark, data).under_test(model_dir)
    features_by_layer: dict[str, list[str]] = {"none": []}
    for feature in recommender.model.features:
        features_by_layer.setdefault(feature.partition("_")[0], []).append(feature)
    variants = [
        recommender.model.blind_to(features) for features in features_by_layer.values()
    ]
    users = materialize_and_measure(recommender.inputs.users(split.train))
    scored = materialize(
        score_with_models(split.test, users, recommender.inputs.items, variants)
    )
    layer_scores = scored.selectExpr(
        "*", "reviews - positives as negatives", "posexplode(scores) as (place, score)"
    )
    layer_scores = layer_scores.withColumn(
        "layer", lit(list(features_by_layer))[col("place")]
    )
    shifts = layer_scores.groupBy("layer").agg(
        expr("sum(reviews * abs(score - scores[0])) / sum(reviews) as score_shift")
    )
    report = (
        exact_auc(layer_scores, ["layer"])
        .join(shifts, "layer")
        .select("layer", "auc", "score_shift")
    )
    return fill_missing_groups(report, "layer", list(features_by_layer))


def training_log(
    spark: SparkSession, data: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Build each run's metric series from its batch records: every 50th batch loss and each epoch's mean loss.

    Upserts the series into ``training_log``, which is partitioned by run, and returns the full log.
    """
    log_dir = resolve_output_folder(spark, output_dir, "training-log")
    replace_runs(
        metric_series(distinct_batches(read_table(spark, data, "batch_losses"))),
        log_dir,
    )
    return read_series(spark, log_dir)


def early_stopping_epoch(
    spark: SparkSession, data: Tables, *, patience: int = PATIENCE
) -> DataFrame:
    """Find the early stopping epoch and the best epoch of each recorded run, based on validation loss.

    A run stops after ``patience`` epochs without improvement. Returns one row per ``run_id``: ``stop_epoch``,
    ``best_epoch``, ``best_loss``, and whether it ``converged`` within the recorded epochs.
    """
    batch_losses = read_table(spark, data, "batch_losses")
    stop_epochs = stopping_points(distinct_batches(batch_losses), patience)
    return (
        batch_losses.select("run_id")
        .distinct()
        .join(stop_epochs, "run_id", "left")
        .fillna(False, ["converged"])
    )


def _score_pairs_by_split(
    spark: SparkSession, data: Tables, model_dir: str | None
) -> DataFrame:
    """Score each reviewed user-item pair once and return its positive and negative review counts per ``split``."""
    recommender, split = InputTables(spark, data).under_test(model_dir)
    stack_args = ", ".join(
        f"'{period}', {period}_positives, {period}_reviews - {period}_positives"
        for period in PERIODS
    )
    return (
        recommender.score(split.pairs, split.train)
        .selectExpr("score", f"stack(2, {stack_args}) as (split, positives, negatives)")
        .filter("positives + negatives > 0")
    )
