"""Apply a model to a catalogue and review history to produce embeddings, scores and recommendations."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from tastegrid.model import Model, Scaler
from tastegrid.operators.block_scan import Exclusions
from tastegrid.operators.catalog import Catalog
from tastegrid.operators.embedding import embed, embed_sized, score_with_model
from tastegrid.operators.profiles import build_mean_profiles
from tastegrid.operators.retrieval import top_k
from tastegrid.settings import K
from tastegrid.sources.artifacts import export_artifacts
from tastegrid.sources.tables import write_table
from tastegrid.sources.workspace import (
    Sized,
    materialize,
    measure_size,
    materialize_and_measure,
)

USER_KEYS = ("user_id",)


@dataclass(frozen=True)
class FeatureSpace:
    """Standardised item and user feature vectors, used as tower inputs."""

    catalog: Catalog
    scaler: Scaler

    @cached_property
    def items(self) -> Sized:
        return replace(
            self.catalog.items, frame=self.scaler.transform(self.catalog.items.frame)
        )

    def users(
        self,
        history: DataFrame,
        by: Sequence[str] = USER_KEYS,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return feature vectors for users with a profile, optionally filtered to ``only`` (one row per user)."""
        profiles = build_mean_profiles(history, self.catalog, by).drop("positives")
        return self.scaler.transform(
            profiles if only is None else profiles.join(only.select(*by), list(by))
        )

    def recommend(
        self, history: DataFrame, k: int = K, only: DataFrame | None = None
    ) -> DataFrame:
        """Recommend unseen items by feature similarity, without applying either tower."""
        return top_k(
            self.users(history, only=only),
            self.items,
            k,
            build_seen_exclusions(history),
        )


@dataclass(frozen=True)
class Recommender:
    """Scores and recommends catalogue items using a model.

    If provided, ``saved_embeddings`` are used for retrieval instead of re-embedding the catalogue. A model without a
    user tower recommends to the users in ``learnt_users``, using their stored vectors.
    """

    model: Model
    catalog: Catalog
    saved_embeddings: DataFrame | None = None
    learnt_users: DataFrame | None = None

    @cached_property
    def inputs(self) -> FeatureSpace:
        return FeatureSpace(self.catalog, self.model.scaler)

    @cached_property
    def item_embeddings(self) -> Sized:
        if self.saved_embeddings is not None:
            return measure_size(self.saved_embeddings)
        return embed_sized(self.inputs.items, self.model.item_tower)

    def with_stored(self, stored_embeddings: DataFrame) -> "Recommender":
        """Return a recommender that uses ``stored_embeddings``, backfilling any missing catalogue items.

        Stored items absent from the catalogue are dropped, unless an incremental load added them (``line_id`` is set).
        """
        catalog_ids = self.catalog.items.lookup.selectExpr(
            "business_id", "true as listed"
        )
        joined = stored_embeddings.join(catalog_ids, "business_id", "left")
        retained = joined.filter("listed or line_id is not null").select(
            "business_id", "vector"
        )
        backfilled = embed(
            self.inputs.items.frame.join(stored_embeddings, "business_id", "left_anti"),
            self.model.item_tower,
        )
        return replace(
            self, saved_embeddings=materialize(retained.unionByName(backfilled))
        )

    def user_embeddings(
        self,
        history: DataFrame,
        by: Sequence[str] = USER_KEYS,
        only: DataFrame | None = None,
    ) -> DataFrame:
        return embed(self.inputs.users(history, by, only), self.model.user_tower)

    def recommend(
        self,
        history: DataFrame,
        k: int = K,
        unseen: bool = False,
        by: Sequence[str] = USER_KEYS,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` items for each user with a profile. If ``unseen``, exclude items in their history."""
        exclusions = build_seen_exclusions(history, by) if unseen else None
        if self.learnt_users is None:
            return self.top_k(self.inputs.users(history, by, only), k, exclusions)
        users = (
            self.learnt_users
            if only is None
            else only.select(*by).join(self.learnt_users, "user_id")
        )
        return top_k(users, self.item_embeddings, k, exclusions)

    def top_k(
        self, user_inputs: DataFrame, k: int, exclusions: Exclusions | None
    ) -> DataFrame:
        """Return the top ``k`` items for each row of user tower inputs."""
        user_tower = self.model.user_tower
        if self.saved_embeddings is not None:
            return top_k(
                user_inputs, self.item_embeddings, k, exclusions, query_tower=user_tower
            )
        return top_k(
            user_inputs,
            self.inputs.items,
            k,
            exclusions,
            tower=self.model.item_tower,
            query_tower=user_tower,
        )

    def export(self, output_dir: str) -> "Recommender":
        """Write the artifacts to ``output_dir`` and return a recommender that uses the exported embeddings."""
        users = (
            None
            if self.learnt_users is None
            else write_table(self.learnt_users, output_dir, "user_embeddings")
        )
        items = export_artifacts(self.model, self.item_embeddings.frame, output_dir)
        return replace(self, saved_embeddings=items, learnt_users=users)

    def score(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        """Add ``score`` to the pairs whose user has a profile in ``history`` and whose item is in the catalogue."""
        return score_with_model(
            pairs,
            materialize_and_measure(self.inputs.users(history)),
            self.inputs.items,
            self.model,
        )


def build_seen_exclusions(
    history: DataFrame, by: Sequence[str] = USER_KEYS, shared: bool = False
) -> Exclusions:
    """Build exclusions from every item in each user's history, regardless of rating."""
    return Exclusions(history.select(*by, "business_id"), by, shared)
