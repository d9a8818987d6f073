"""The fitted model: feature order, scaler and tower weights. Model size is independent of dataset size."""

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.errors import InputError
from tastegrid.functions.vectors import log_compress, vector_literal
from tastegrid.kernels.network import ITEM, USER, Tower, TowerShape
from tastegrid.settings import TrainingSettings

MAX_BROADCAST_MODEL_BYTES = 512 << 20


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each log-compressed feature, shared by users and items."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``raw`` with ``vector``, the log-compressed and standardised features used as tower inputs."""
        mean = vector_literal(self.mean)
        scale = vector_literal(self.scale)
        vector = F.transform(
            "raw", lambda value, i: (log_compress(value) - mean[i]) / scale[i]
        )
        return df.withColumn("vector", vector).drop("raw")


@dataclass(frozen=True, eq=False)
class Model:
    """A model with one flattened ``weights`` row per tower. Models with per-user-id embeddings have no user tower."""

    scaler: Scaler
    shape: TowerShape
    weights: np.ndarray

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @property
    def item_tower(self) -> Tower:
        return self.shape.tower(self.weights[ITEM])

    @property
    def has_user_tower(self) -> bool:
        return len(self.weights) > USER

    @property
    def user_tower(self) -> Tower:
        if not self.has_user_tower:
            raise InputError(
                "this job embeds profiles, but the model has vectors per user id and no user tower"
            )
        return self.shape.tower(self.weights[USER])

    def blind_to(self, features: Collection[str]) -> "Model":
        """Return a copy of the model with ``features`` ablated, as if their standardised inputs were always 0."""
        weights = self.weights.copy()
        for tower_weights in weights:
            self.shape.tower(tower_weights).hidden_weights[
                :, [name in features for name in self.features]
            ] = 0
        return replace(self, weights=weights)


@dataclass(frozen=True, eq=False)
class Progress:
    """The current state of a training run. ``state`` stacks the weights and Adam's first and second moments."""

    scaler: Scaler
    shape: TowerShape
    state: np.ndarray
    epoch: int = 0
    step: int = 0

    @classmethod
    def random(
        cls, scaler: Scaler, settings: TrainingSettings, with_user_tower: bool = True
    ) -> "Progress":
        shape = TowerShape(
            len(scaler.features), settings.hidden_dim, settings.embed_dim
        )
        return cls.of(
            Model(
                scaler,
                shape,
                shape.random_weights(2 if with_user_tower else 1, settings.seed),
            )
        )

    @classmethod
    def of(cls, model: Model, dtype: type = np.float32) -> "Progress":
        state = np.zeros((3, *model.weights.shape), dtype)
        state[0] = model.weights
        return cls(model.scaler, model.shape, state)

    @property
    def model(self) -> Model:
        return Model(self.scaler, self.shape, self.state[0].copy())


def broadcast_parameters(spark: SparkSession, *arrays: np.ndarray) -> Broadcast:
    """Broadcast model parameters as a tuple of arrays, after checking their size."""
    size = sum(array.nbytes for array in arrays)
    if size > MAX_BROADCAST_MODEL_BYTES:
        raise InputError(
            f"the model takes {size} bytes; at most {MAX_BROADCAST_MODEL_BYTES} can be sent to every executor"
        )
    return spark.sparkContext.broadcast(arrays)
