"""Shared input handling for jobs: reading, labelling and splitting reviews, and loading the model."""

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tastegrid.errors import InputError
from tastegrid.operators.catalog import Catalog, check_joinable, item_ids
from tastegrid.operators.changes import REVIEW_COLUMNS
from tastegrid.operators.examples import TrainingData
from tastegrid.operators.interactions import (
    select_dated_positives,
    filter_known_items,
    select_positive_rows,
    aggregate_history,
    to_interactions,
    with_label,
)
from tastegrid.operators.recommender import Recommender
from tastegrid.operators.splits import TimeSplit, split_by_time
from tastegrid.session import run_concurrently, enable_skew_join_optimization
from tastegrid.sources.artifacts import (
    check_export,
    resolve_current_version,
    load_item_embeddings,
    load_model,
)
from tastegrid.sources.dataset import Dataset, Tables
from tastegrid.sources.feeds import (
    ParseResult,
    parse_business_lines,
    parse_review_lines,
)
from tastegrid.sources.tables import read_table
from tastegrid.sources.workspace import materialize, new_folder


class InputTables:
    """A job's input tables, each loaded lazily on first access and then reused."""

    def __init__(self, spark: SparkSession, data: Tables):
        self.spark, self.data = spark, Dataset.of(data)
        self.rules = self.data.rules
        enable_skew_join_optimization(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data, name)

    def review_lines(
        self, lines_df: DataFrame, require_review_id: bool = False
    ) -> ParseResult:
        return parse_review_lines(
            lines_df, require_review_id, self.data.renamed("review_feed")
        )

    def business_lines(self, lines_df: DataFrame) -> ParseResult:
        return parse_business_lines(lines_df, self.data.renamed("business_feed"))

    def review_versions(self, lines_df: DataFrame) -> ParseResult:
        """Parse review feed lines into the schema of the current reviews table."""
        accepted_df, rejected_df = self.review_lines(lines_df, require_review_id=True)
        interactions_df = to_interactions(
            accepted_df, "line_id", date_format=self.rules.date_format
        )
        return ParseResult(interactions_df.select(*REVIEW_COLUMNS), rejected_df)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def item_table(self) -> DataFrame:
        return self.table("item_features")

    @cached_property
    def items(self) -> DataFrame:
        """The item ids in the catalogue."""
        return item_ids(self.item_table)

    @cached_property
    def interactions(self) -> DataFrame:
        return to_interactions(self.reviews, date_format=self.rules.date_format)

    @property
    def review_columns(self) -> list[str]:
        return [*self.reviews.columns, *self.interactions.columns, "label"]

    @cached_property
    def labelled(self) -> DataFrame:
        """Labelled interactions that have a user and a catalogue item, with no date filter."""
        return filter_known_items(
            with_label(self.interactions, self.rules.positive_threshold), self.items
        )

    @cached_property
    def history(self) -> DataFrame:
        """Interaction history aggregated over all dates."""
        history_df = aggregate_history(
            with_label(self.interactions, self.rules.positive_threshold)
        )
        return materialize(filter_known_items(history_df, self.items))

    @cached_property
    def positives(self) -> DataFrame:
        """All positive reviews, for jobs that need user profiles but not seen items."""
        return select_positive_rows(self.interactions, self.rules.positive_threshold)

    @cached_property
    def likes(self) -> DataFrame:
        """Positive reviews with a valid date, including those of businesses outside the catalogue."""
        return select_dated_positives(self.interactions, self.rules.positive_threshold)

    def split(
        self, review_ids: bool = False, validation_share: Fraction | None = None
    ) -> TimeSplit:
        """Return the temporal split. ``review_id`` is included only on request, as most jobs only need counts.

        With ``validation_share``, the test set is that fraction of all reviews, held out from the end of the train
        period, and the actual test period is excluded.
        """
        train_share = Fraction(str(self.rules.train_share))
        if validation_share and validation_share >= train_share:
            raise InputError(
                "the train period is too short to take a validation period from"
            )
        test_bounds = (
            (train_share - validation_share, train_share)
            if validation_share
            else (train_share, 1)
        )
        return split_by_time(
            self.labelled if review_ids else self.labelled.drop("review_id"),
            *test_bounds
        )

    def detected_catalog(self, exclude: Sequence[str] = ()) -> Catalog:
        """Build the catalogue with its numeric columns as features, and validate it for training."""
        catalog = Catalog.detect(self.item_table, exclude)
        check_joinable(self.item_table, catalog.features, self.review_columns)
        return catalog

    def training_data(
        self,
        review_ids: bool = False,
        validation_share: Fraction | None = None,
        exclude: Sequence[str] = (),
        allow_empty: bool = False,
    ) -> TrainingData:
        """Split the reviews, detect the feature columns and fit a scaler."""
        tasks = (
            lambda: self.split(review_ids, validation_share),
            lambda: self.detected_catalog(exclude),
        )
        return TrainingData.prepare(*run_concurrently(self.spark, *tasks), allow_empty)

    def recommender(
        self, model_dir: Tables | None, stored_embeddings: bool = False
    ) -> Recommender:
        """Load the saved model and recompute embeddings for the current catalogue. Raises if the export is incomplete.

        With ``stored_embeddings``, item embeddings saved in the model folder are reused where available.
        """
        source = resolve_current_version(self.spark, model_dir or self.data)
        recommender = self.unchecked_recommender(source)
        if check_export(self.spark, source, recommender.model) and stored_embeddings:
            return recommender.with_stored(load_item_embeddings(self.spark, source))
        return recommender

    def unchecked_recommender(self, model_dir: Tables | None) -> Recommender:
        """Load the saved model for the current catalogue without validating its exported embeddings."""
        source = resolve_current_version(self.spark, model_dir or self.data)
        model, item_features_df = run_concurrently(
            self.spark, lambda: load_model(self.spark, source), lambda: self.item_table
        )
        user_embeddings_df = (
            None
            if model.has_user_tower
            else read_table(self.spark, source, "user_embeddings")
        )
        return Recommender(
            model,
            Catalog.select(item_features_df, model.features),
            learnt_users=user_embeddings_df,
        )

    def in_service(self, model_dir: Tables | None) -> tuple[Recommender, DataFrame]:
        """Return the saved model and the full interaction history for serving."""
        return tuple(
            run_concurrently(
                self.spark, lambda: self.recommender(model_dir), lambda: self.history
            )
        )

    def under_test(self, model_dir: Tables | None) -> tuple[Recommender, TimeSplit]:
        """Return the saved model and the temporal split for evaluation."""
        return tuple(
            run_concurrently(
                self.spark, lambda: self.recommender(model_dir), self.split
            )
        )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    return str(output_dir) if output_dir else new_folder(spark, purpose)
