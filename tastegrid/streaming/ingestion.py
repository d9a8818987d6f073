"""Streaming jobs that incrementally update interactions, profiles and neighbourhood features."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.businesses import restaurant_sites
from tastegrid.operators.catalog import Catalog
from tastegrid.operators.changes import ReviewStore, get_latest_records
from tastegrid.operators.interactions import select_positive_rows
from tastegrid.operators.map_layers import sound_features
from tastegrid.operators.profiles import build_mean_profiles
from tastegrid.operators.reshape import explode_features
from tastegrid.operators.spatial import measures_by_layer, stored_grid
from tastegrid.plans.inputs import InputTables, resolve_output_folder
from tastegrid.sources.dataset import Tables
from tastegrid.sources.stored_tables import KeyedTable
from tastegrid.sources.workspace import materialize
from tastegrid.streaming.runner import Runner


def stream_interactions(
    spark: SparkSession,
    data: Tables,
    *,
    output_dir: str | None = None,
    runner: Runner = Runner(),
) -> DataFrame:
    """Upsert the latest version of each review in the feed into ``interactions``, counting its deliveries.

    Invalid lines are written to ``rejected_review_lines``. Returns one row per ``review_id``: its latest ``line_id``,
    that line's values, and ``deliveries``.
    """
    folder = resolve_output_folder(spark, output_dir, "interactions")
    inputs = InputTables(spark, data)
    table = KeyedTable(spark, f"{folder}/interactions", ["review_id"])
    dead_letter_table = KeyedTable(
        spark, f"{folder}/rejected_review_lines", ["line_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = inputs.review_versions(batch_df)
        dead_letter_table.merge(rejected, batch_id=batch_id)
        incoming_df = accepted.selectExpr("*", "1L as deliveries")
        table.merge(
            get_latest_records(
                table.with_stored(incoming_df), "review_id", total="deliveries"
            ),
            batch_id=batch_id,
        )

    return runner.keep(
        table, runner.read(spark, data, "review_feed"), folder, process_batch
    )


def stream_user_profiles(
    spark: SparkSession,
    data: Tables,
    *,
    output_dir: str | None = None,
    runner: Runner = Runner(),
) -> DataFrame:
    """Initialize ``profiles`` from the dump and update it as reviews are added or edited.

    Each batch recomputes the affected users' profiles from their current reviews, so an edit retracts exactly the
    review's previous contribution and users with no remaining positives are deleted. Returns one row per ``user_id``
    and ``feature``: the number of ``positives`` and their mean ``value``.
    """
    folder = resolve_output_folder(spark, output_dir, "profiles")
    inputs = InputTables(spark, data)
    catalog = Catalog.detect(inputs.item_table)
    threshold = inputs.rules.positive_threshold
    reviews = ReviewStore(folder, inputs.interactions)
    profiles = KeyedTable(spark, f"{folder}/profiles", ["user_id"])
    if not profiles.exists():
        profiles.create(
            build_mean_profiles(
                select_positive_rows(reviews.by_user.read(), threshold), catalog
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = reviews.changes(inputs.review_versions(batch_df).accepted)
        # Merge profiles first: until the reviews are merged, a replayed batch still finds the same affected users.
        profiles.merge(
            build_mean_profiles(
                select_positive_rows(changes.current, threshold), catalog
            ),
            changes.users.frame,
            batch_id,
        )
        changes.merge(batch_id)

    runner.run(runner.read(spark, data, "review_feed"), folder, process_batch)
    feature_values_df = explode_features(profiles.read(), "raw", catalog.features)
    return feature_values_df.select("user_id", "feature", "positives", "value")


def stream_geo_features(
    spark: SparkSession,
    data: Tables,
    *,
    output_dir: str | None = None,
    runner: Runner = Runner(),
) -> DataFrame:
    """Compute neighbourhood features for each incoming restaurant record and upsert them into ``geo_features``.

    Returns ``feature_count`` and ``extent``, in metres or square metres, per ``line_id``, ``layer`` and ``radius_m``.
    The map is spatially indexed once into ``map_grid``, and each batch reads only the cells around its restaurants.
    """
    folder = resolve_output_folder(spark, output_dir, "geo-features")
    table = KeyedTable(spark, f"{folder}/geo_features", ["line_id"])
    inputs = InputTables(spark, data)
    grid = stored_grid(
        sound_features(inputs.table("map_features")), f"{folder}/map_grid"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        businesses_df = inputs.business_lines(batch_df).accepted
        sites_df = materialize(
            restaurant_sites(
                businesses_df, inputs.rules.categories, ["line_id", "business_id"]
            )
        )
        columns = (
            "line_id",
            "layer",
            "radius_m",
            "business_id",
            "feature_count",
            "extent",
        )
        table.merge(
            measures_by_layer(sites_df, grid).select(*columns), batch_id=batch_id
        )

    return runner.keep(
        table, runner.read(spark, data, "business_feed"), folder, process_batch
    )
