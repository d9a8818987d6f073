"""Training inputs: the prepared split and vectors, and the pairwise and pointwise examples built from them."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame

from tastegrid.errors import InputError
from tastegrid.kernels.steps import CROSS_ENTROPY, PAIRWISE, Objective
from tastegrid.model import Scaler
from tastegrid.operators.catalog import Catalog
from tastegrid.operators.ordering import with_random_draw
from tastegrid.operators.recommender import FeatureSpace
from tastegrid.operators.sampling import (
    NegativeSampler,
    explode_epochs_sql,
    index_items,
)
from tastegrid.operators.scaling import fit_weighted_scaler
from tastegrid.operators.shards import Placement, Shards
from tastegrid.operators.splits import TimeSplit
from tastegrid.operators.vector_lookup import attach_vectors, pack_vectors
from tastegrid.session import get_block_rows, run_concurrently, get_tile_rows
from tastegrid.settings import TrainingSettings
from tastegrid.sources.workspace import Sized, materialize, materialize_and_measure

MAX_PACKED_EPOCHS = 32


@dataclass(frozen=True)
class TrainingData:
    """A time split with a scaler fitted on its train period. Test ratings do not leak into training."""

    split: TimeSplit
    inputs: FeatureSpace
    fitted_rows: int

    @classmethod
    def prepare(
        cls, split: TimeSplit, catalog: Catalog, allow_empty: bool = False
    ) -> "TrainingData":
        """Fit the scaler on the train period and build the training data.

        Raises if there are no positive train rows, unless ``allow_empty`` is set, in which case the result has no users
        and an identity scaler.
        """
        if allow_empty and not split.users.rows:
            num_features = len(catalog.features)
            return cls(
                split,
                FeatureSpace(
                    catalog,
                    Scaler(
                        catalog.features, (0.0,) * num_features, (1.0,) * num_features
                    ),
                ),
                0,
            )
        require_positives(split)
        scaler, fitted_rows = fit_weighted_scaler(
            split.of_profiled_users(split.train), catalog
        )
        return cls(split, FeatureSpace(catalog, scaler), fitted_rows)

    def scaled_by(self, scaler: Scaler) -> "TrainingData":
        """Return a copy that uses the scaler from a previous run. Raises if the features do not match."""
        if scaler.features != self.inputs.scaler.features:
            raise InputError(
                f"the saved run has other features: {', '.join(scaler.features)}"
            )
        return replace(self, inputs=replace(self.inputs, scaler=scaler))

    @cached_property
    def users(self) -> Sized:
        return materialize_and_measure(self.inputs.users(self.split.train))

    @cached_property
    def sampler(self) -> NegativeSampler:
        return NegativeSampler.build(
            self.split.train,
            materialize_and_measure(index_items(self.inputs.catalog.items.frame)),
        )

    def with_vectors(
        self, examples_df: DataFrame, item_columns: dict[str, str]
    ) -> DataFrame:
        """Add ``user_vector`` and item vectors. ``item_columns`` maps each ID column to its output vector column."""
        return attach_vectors(examples_df, self.users, self.inputs.items, item_columns)

    def triples(
        self,
        settings: TrainingSettings,
        period: str = "train",
        with_profiles: bool = True,
        runs: int = 1,
    ) -> "Examples":
        """Build (user, positive, negative) triples from the positive rows in ``period``.

        Without profiles, users have no input vectors and each user is pinned to one shard.
        """
        placement, sampler, users = run_concurrently(
            self.split.rows.sparkSession,
            lambda: assign_epoch_positions(self.split.positives(period), settings),
            lambda: self.sampler,
            lambda: self.users if with_profiles else None,
        )
        placement = placement if with_profiles else placement.by_user()
        return replace(
            sample_triples(placement, sampler, users, self.inputs.items, settings),
            runs=runs,
        )

    def labelled_rows(self, settings: TrainingSettings) -> "Examples":
        """Build pointwise examples from all train rows, positive and negative, of users with a profile."""
        placement = assign_epoch_positions(self.split.training_rows, settings)
        examples_df = placement.examples.spread().selectExpr(
            "ticket", "user_id", "business_id", "label", "1 - label as other"
        )

        def repeat_for_epochs(epochs: range) -> DataFrame:
            return examples_df.selectExpr("*", explode_epochs_sql(epochs))

        vectors = (self.users, self.inputs.items)
        return Examples(
            CROSS_ENTROPY,
            placement,
            repeat_for_epochs,
            ["business_id"],
            *vectors,
            settings,
            fixed_rows=examples_df,
        )


@dataclass
class Examples:
    """Provides example shards and their loss function to ``runs`` concurrent training runs.

    Shards are packed lazily from ``rows_for`` and released once every run has finished with them. If all vectors fit in
    one task's memory, multiple epochs are packed at once. Packing does not affect batch contents.

    ``fixed_rows`` holds the examples when they are the same in every epoch. If the user table is too large to
    broadcast, it is joined to these rows only once.
    """

    objective: Objective
    placement: Placement
    rows_for: Callable[[range], DataFrame]
    item_columns: Sequence[str]
    users: Sized | None
    items: Sized
    settings: TrainingSettings
    runs: int = 1
    fixed_rows: DataFrame | None = None
    _packed: dict[int, Shards] = field(default_factory=dict, init=False)
    _finished: Counter = field(default_factory=Counter, init=False)
    _packing: Lock = field(default_factory=Lock, init=False)
    _counting: Lock = field(default_factory=Lock, init=False)

    def shards(self, epoch: int) -> Shards:
        """Return an epoch's shards. A cache hit does not block while another run packs a later epoch."""
        if epoch not in self._packed:
            with self._packing:
                if epoch not in self._packed:
                    shards = self._pack_from(epoch)
                    self._packed |= dict.fromkeys(shards.epochs, shards)
        return self._packed[epoch]

    def finished(self, epoch: int) -> None:
        """Record that one run has completed ``epoch``, and release the shards if no run still needs them."""
        with self._counting:
            self._finished[epoch] += 1
            if (
                self._finished[epoch] == self.runs
                and (shards := self._packed.pop(epoch)).epochs[-1] == epoch
            ):
                shards.table.close()

    def close(self) -> None:
        """Release all remaining shards."""
        for shards in set(self._packed.values()):
            shards.table.close()

    @cached_property
    def _vectors(self) -> list[Sized | None]:
        """User and item vectors in the packed shard format, computed once for all epochs."""
        jobs = (
            lambda: self.users and pack_vectors(self.users, np.float32),
            lambda: pack_vectors(self.items, np.float32),
        )
        return run_concurrently(self.items.frame.sparkSession, *jobs)

    @cached_property
    def _with_users(self) -> DataFrame | None:
        """``fixed_rows`` pre-joined with the user ``vector`` to avoid a shuffle join per epoch, or None if not needed."""
        users, _ = self._vectors
        if self.fixed_rows is None or users.fits_broadcast:
            return None
        return materialize(self.fixed_rows.join(users.lookup, "user_id"))

    def _pack_from(self, epoch: int) -> Shards:
        spark = self.items.frame.sparkSession
        fits_in_task = all(
            table.fits_broadcast and table.rows <= get_tile_rows(spark)
            for table in self._vectors
            if table
        )
        epochs = range(epoch, self.settings.epochs + 1)[
            : MAX_PACKED_EPOCHS if fits_in_task else 1
        ]
        # With a large catalog, items rarely repeat within a shard, so per-shard item vectors would dominate its size.
        share_items = self.items.rows > get_block_rows(spark)
        joined_df = self._with_users
        examples_df = (
            self.rows_for(epochs)
            if joined_df is None
            else joined_df.selectExpr("*", explode_epochs_sql(epochs))
        )
        return self.placement.pack(
            examples_df,
            self.item_columns,
            *self._vectors,
            epochs,
            np.float32,
            share_items,
        )


def sample_triples(
    positives: Placement,
    sampler: NegativeSampler,
    users: Sized | None,
    items: Sized,
    settings: TrainingSettings,
) -> Examples:
    """Pair each positive row with a negative item that is resampled every epoch."""
    indexed_positives_df = positives.examples.spread().join(
        sampler.index.lookup, "business_id"
    )
    sample_negatives = partial(
        sampler.sample_indexes,
        materialize(
            indexed_positives_df.select("ticket", "user_id", "item_index", "draw")
        ),
    )
    indexed_items_df = items.frame.join(sampler.index.lookup, "business_id")
    items_by_index = replace(
        items, frame=indexed_items_df.select("item_index", "vector")
    )
    return Examples(
        PAIRWISE,
        positives,
        sample_negatives,
        ["item_index", "negative_index"],
        users,
        items_by_index,
        settings,
    )


def assign_epoch_positions(
    reviews_df: DataFrame, settings: TrainingSettings
) -> Placement:
    """Assign each review row a random ``draw`` and a position in every epoch. The input may contain duplicates."""
    return Placement.shuffled(with_random_draw(reviews_df, settings.seed), settings)


def require_positives(split: TimeSplit) -> None:
    if not split.users.rows:
        raise InputError(
            "there is no positive train row; check the ratings and the positive threshold"
        )
