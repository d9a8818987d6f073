"""Jobs that turn the prepared tables into training data: splitting, user profiles, scaling and sampling.

They use reviews that have a user, a catalogue item and a valid date. Rows are not deduplicated. Jobs that build
profiles or fit the scaler raise if the train set has no positive reviews.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, posexplode

from tastegrid.functions.parsing import quote_identifier
from tastegrid.functions.vectors import dot, norm
from tastegrid.operators.catalog import Catalog, check_joinable, profile_columns
from tastegrid.operators.examples import TrainingData, require_positives
from tastegrid.operators.interactions import with_label
from tastegrid.operators.ordering import with_random_draw
from tastegrid.operators.profiles import attach_features, build_mean_profiles
from tastegrid.operators.quantiles import as_timestamp
from tastegrid.operators.reshape import explode_features, fill_missing_groups
from tastegrid.operators.sampling import (
    NegativeSampler,
    index_items,
    shuffle_into_batches,
)
from tastegrid.operators.splits import TimeSplit, stratify_by_label
from tastegrid.plans.inputs import InputTables, resolve_output_folder
from tastegrid.session import run_concurrently
from tastegrid.settings import BATCH_SIZE, EPOCHS, VALIDATION_SHARE, SEED
from tastegrid.sources.artifacts import save_feature_names, save_scaler
from tastegrid.sources.dataset import Tables
from tastegrid.sources.tables import local_table, write_table
from tastegrid.sources.workspace import materialize_and_measure

DATE_SKETCH_ACCURACY = 10_000


def temporal_split(spark: SparkSession, data: Tables) -> DataFrame:
    """Label the reviews and split them at the exact 0.8 quantile of their dates. Equal dates go to the same split.

    Returns each review's ids, ``review_date``, ``label`` and ``split``, which is 'train' or 'test'.
    """
    return InputTables(spark, data).split(review_ids=True).rows


def attach_item_features(spark: SparkSession, data: Tables) -> DataFrame:
    """Add the label and one column per raw feature to every review of a catalogue item, with no date filter.

    This denormalised table is for exploration and other model types. Two-tower training never builds it.
    """
    inputs = InputTables(spark, data)
    catalog = inputs.detected_catalog()
    labelled_df = with_label(inputs.interactions, inputs.rules.positive_threshold)
    feature_exprs = (
        f"raw[{index}] as {quote_identifier(name)}"
        for index, name in enumerate(catalog.features)
    )
    return attach_features(
        labelled_df.filter("user_id is not null"), catalog
    ).selectExpr(*labelled_df.columns, *feature_exprs)


def split_summary(spark: SparkSession, data: Tables) -> DataFrame:
    """Return a one-row summary of the cutoff and the sizes of the training and evaluation data.

    ``profile_users`` counts users with a positive train row, ``training_rows`` counts all their train rows, and
    ``label_classes`` is the number of distinct labels in those rows.
    """
    inputs = InputTables(spark, data)
    split = inputs.split()
    column_profile = profile_columns(inputs.item_table)
    return _compute_split_sizes(split).select(
        as_timestamp(split.cutoff).alias("cutoff"),
        "*",
        expr(
            "int(train_positives > 0) + int(training_rows > train_positives) as label_classes"
        ),
        expr(f"{len(column_profile.features)} as features"),
        expr(f"{column_profile.rows}L as catalog_items"),
    )


def approx_time_cutoff(
    spark: SparkSession, data: Tables, *, percents: Sequence[int] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Estimate several cutoffs in one pass with a quantile sketch. The rank error is at most 0.01% of the rows.

    Returns ``row_count`` and ``cutoff`` per ``train_percent``.
    """
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    cutoffs_df = InputTables(spark, data).labelled.selectExpr(
        "count(review_date) as row_count",
        f"approx_percentile(review_date, array({quantiles_sql}), {DATE_SKETCH_ACCURACY}) as cutoffs",
    )
    exploded_df = cutoffs_df.select(
        "*", posexplode(lit(list(percents))).alias("place", "train_percent")
    )
    return exploded_df.selectExpr(
        "train_percent", "row_count", "get(cutoffs, place) as cutoff"
    )


def label_threshold_sweep(
    spark: SparkSession, data: Tables, *, thresholds: Sequence[int] = (-1, 0, 1, 2, 3)
) -> DataFrame:
    """Count the positives, users and liked items at each centred rating threshold, over all dates.

    A user or item has a positive exactly when its maximum rating exceeds the threshold, so one aggregation covers all
    thresholds. Returns one row per ``threshold``: ``positives``, ``negatives``, ``users``, ``liked_items`` and
    ``users_without_profile``.
    """
    ratings_df = InputTables(spark, data).labelled.withColumn(
        "value", col("centered_rating")
    )
    max_ratings_df = ratings_df.groupingSets(
        [["user_id"], ["business_id"], ["value"]], "user_id", "business_id", "value"
    ).agg(expr("max(centered_rating) as best"), expr("count(*) as size"))
    kind_expr = "case when user_id is not null then 'user' when business_id is not null then 'item' else 'rows' end as kind"
    counts_df = (
        max_ratings_df.select("*", explode(lit(list(thresholds))).alias("threshold"))
        .selectExpr(
            "threshold",
            "size",
            kind_expr,
            "coalesce(best > threshold, false) as positive",
        )
        .groupBy("threshold")
        .agg(
            expr("sum(if(kind = 'rows' and positive, size, 0)) as positives"),
            expr("sum(if(kind = 'rows' and not positive, size, 0)) as negatives"),
            expr("count_if(kind = 'user' and positive) as users"),
            expr("count_if(kind = 'item' and positive) as liked_items"),
            expr("count_if(kind = 'user' and not positive) as users_without_profile"),
        )
    )
    return fill_missing_groups(
        counts_df, "threshold", thresholds, counts=counts_df.columns[1:]
    )


def validate_training_inputs(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the rows that training would drop and flag blocking problems, before starting a costly run.

    Raises on a missing required review column, a feature name that collides with a review column, or a duplicate item
    id. Returns one row per ``check_name`` with its ``amount``. ``passed`` is false when a required count is zero.
    """
    inputs = InputTables(spark, data)
    flagged_df = inputs.interactions.join(
        inputs.items.withColumn("listed", lit(True)), "business_id", "left"
    )
    features = profile_columns(inputs.item_table).features
    check_joinable(inputs.item_table, features, inputs.review_columns)
    quality_counts = flagged_df.selectExpr(
        "count(*) as review_rows",
        "count_if(user_id is null or business_id is null) as null_id_rows",
        "count_if(business_id is not null and listed is null) as unknown_item_rows",
        "count_if(review_date is null) as bad_date_rows",
        "count_if(rating is null) as missing_rating_rows",
    ).first()
    split_sizes = (
        _compute_split_sizes(inputs.split())
        .select("train_positives", "training_rows")
        .first()
    )
    required_counts = {"feature_columns": len(features)} | split_sizes.asDict()
    rows = [
        (name, count, count > 0 or name not in required_counts)
        for name, count in (quality_counts.asDict() | required_counts).items()
    ]
    return local_table(spark, rows, "check_name string, amount bigint, passed boolean")


def stratified_split(
    spark: SparkSession,
    data: Tables,
    *,
    test_share: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the train rows of users with a profile, stratified by label and with exact sizes.

    Returns each row's ids, ``label`` and ``side``. The 'test' side is used to monitor AUC during training.
    """
    return stratify_by_label(
        InputTables(spark, data).split(review_ids=True).training_rows, test_share, seed
    )


def user_item_sets(spark: SparkSession, data: Tables) -> DataFrame:
    """Flag the items that each user has seen or liked in the train period, and liked in the test period.

    Returns ``seen``, ``liked`` and ``truth`` for each user-item pair in at least one of those sets.
    """
    flag_exprs = (
        "train_reviews > 0 as seen",
        "train_positives > 0 as liked",
        "test_positives > 0 as truth",
    )
    return (
        InputTables(spark, data)
        .split()
        .pairs.selectExpr("user_id", "business_id", *flag_exprs)
        .filter("seen or truth")
    )


def user_profiles(spark: SparkSession, data: Tables) -> DataFrame:
    """Build user profiles by averaging raw item features over positive train reviews. Raises if there are none.

    Returns one row per ``user_id`` and ``feature``: the number of ``positives`` and their mean ``value``.
    """
    inputs = InputTables(spark, data)
    split, catalog = run_concurrently(
        spark, inputs.split, lambda: Catalog.detect(inputs.item_table)
    )
    require_positives(split)
    exploded_df = explode_features(
        build_mean_profiles(split.train, catalog), "raw", catalog.features
    )
    return exploded_df.select("user_id", "feature", "positives", "value")


def fit_scaler(
    spark: SparkSession, data: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Fit each log-transformed feature's mean and scale on the train reviews of users with a profile.

    Writes ``model_features`` and ``feature_names.json``. Returns the saved scaler: ``feature``, ``feature_no``,
    ``row_count``, ``mean`` and ``scale`` (the population standard deviation, or 1 for a constant feature).
    """
    folder = resolve_output_folder(spark, output_dir, "scaler")
    training_data = InputTables(spark, data).training_data()
    save_feature_names(spark, training_data.inputs.scaler.features, folder)
    scaler_df = save_scaler(spark, training_data.inputs.scaler, folder)
    return scaler_df.selectExpr(
        "feature",
        "feature_no",
        f"{training_data.fitted_rows}L as row_count",
        "mean",
        "scale",
    )


def item_vectors(spark: SparkSession, data: Tables) -> DataFrame:
    """Clean, log-transform and standardise the features of every catalogue item, including those without reviews.

    Returns the item tower inputs: one ``value`` per ``business_id`` and ``feature``.
    """
    model_inputs = InputTables(spark, data).training_data().inputs
    return explode_features(
        model_inputs.items.frame, "vector", model_inputs.scaler.features
    )


def user_vectors(spark: SparkSession, data: Tables) -> DataFrame:
    """Apply the item feature scaler to the train profiles to produce the user tower inputs.

    Returns one ``value`` per ``user_id`` and ``feature``. Features are averaged before clipping and the log transform.
    """
    training_data = InputTables(spark, data).training_data(allow_empty=True)
    return explode_features(
        training_data.inputs.users(training_data.split.train),
        "vector",
        training_data.inputs.scaler.features,
    )


def training_matrix(
    spark: SparkSession, data: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``training_examples``: each train row of a user with a profile, with its label and both vectors.

    Returns the rows with the user and item vector norms and their dot product. Raises if there are no such rows.
    """
    folder = resolve_output_folder(spark, output_dir, "examples")
    training_data = InputTables(spark, data).training_data(review_ids=True)
    examples_df = training_data.with_vectors(
        training_data.split.side("train"), {"business_id": "item_vector"}
    )
    vector_stats = {
        "user_norm": norm("user_vector"),
        "item_norm": norm("item_vector"),
        "dot": dot("user_vector", "item_vector"),
    }
    return write_table(
        examples_df.withColumns(vector_stats), folder, "training_examples"
    ).drop("user_vector", "item_vector")


def index_catalog(spark: SparkSession, data: Tables) -> DataFrame:
    """Assign each catalogue item a zero-based index in id order, for sampling and matrix lookups.

    Returns ``business_id`` and a contiguous ``item_index``.
    """
    return index_items(InputTables(spark, data).items)


def sample_training_triples(
    spark: SparkSession,
    data: Tables,
    *,
    epochs: int = EPOCHS,
    seed: int = SEED,
    with_vectors: bool = False,
) -> DataFrame:
    """Sample one negative per epoch and positive train row from the items the user has not liked.

    These are the triples used in training. ``with_vectors`` adds the scaled user, positive and negative vectors. Returns
    ``epoch``, ``review_id``, ``user_id``, ``positive_id`` and ``negative_id``. A user who liked every item has no rows.
    """
    inputs = InputTables(spark, data)
    split, item_index = run_concurrently(
        spark,
        lambda: inputs.split(review_ids=True),
        lambda: materialize_and_measure(index_items(inputs.items)),
    )
    sampler = NegativeSampler.build(split.train, item_index)
    triples_df = sampler.sample(
        with_random_draw(split.positives(), seed), range(1, epochs + 1)
    )
    triples_df = triples_df.selectExpr(
        "epoch", "review_id", "user_id", "business_id as positive_id", "negative_id"
    )
    if not with_vectors:
        return triples_df
    training_data = TrainingData.prepare(split, inputs.detected_catalog())
    return training_data.with_vectors(
        triples_df, {"positive_id": "positive_vector", "negative_id": "negative_vector"}
    )


def export_training_triples(
    spark: SparkSession,
    data: Tables,
    *,
    output_dir: str | None = None,
    epochs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Write ``training_triples`` with all three vectors, partitioned by epoch, for training outside Spark.

    Returns the triples with their ``margin``: the positive item's feature dot product with the user minus the negative
    item's. A negative margin indicates a hard triple.
    """
    triples_df = sample_training_triples(
        spark, data, epochs=epochs, seed=seed, with_vectors=True
    )
    margin = dot("user_vector", "positive_vector") - dot(
        "user_vector", "negative_vector"
    )
    folder = resolve_output_folder(spark, output_dir, "triples")
    written_df = write_table(
        triples_df.withColumn("margin", margin),
        folder,
        "training_triples",
        partition_by="epoch",
    )
    return written_df.drop("user_vector", "positive_vector", "negative_vector")


def shuffle_batches(
    spark: SparkSession,
    data: Tables,
    *,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Reshuffle the positive train rows for every epoch and split them into batches.

    Returns each ``review_id`` with its ``epoch``, ``batch_no`` and ``slot_no``.
    """
    split = InputTables(spark, data).split(review_ids=True)
    positives_df = split.positives().select("review_id")
    return shuffle_into_batches(positives_df, range(1, epochs + 1), batch_size, seed)


def _compute_split_sizes(split: TimeSplit) -> DataFrame:
    user_counts_df = split.rows.groupBy("user_id").agg(
        expr("count_if(split = 'train') as train_rows"),
        expr("count_if(split = 'test') as test_rows"),
        expr("count_if(split = 'train' and label = 1) as train_positives"),
        expr("count_if(split = 'test' and label = 1) as test_positives"),
    )
    return user_counts_df.selectExpr(
        *(f"coalesce(sum({name}), 0) as {name}" for name in user_counts_df.columns[1:]),
        "count_if(train_positives > 0) as profile_users",
        "coalesce(sum(if(train_positives > 0, train_rows, 0)), 0) as training_rows",
    )
