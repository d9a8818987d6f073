"""Shared job defaults and training hyperparameters."""

from dataclasses import dataclass

from tastegrid.errors import InputError

# Ratings range from 1 to 5 stars. After subtracting 2, ratings of 3 or more exceed the default threshold.
RATING_OFFSET = 2.0
POSITIVE_THRESHOLD = 0.0
# The business categories that count as restaurants.
CATEGORIES = ("restaurants",)
# Training fraction for the temporal split, and the number of recommendations per list.
TRAIN_SHARE = 0.8
K = 10
# Training defaults, also used by the sampling jobs.
EPOCHS = 30
BATCH_SIZE = 2048
VALIDATION_SHARE = 0.2
SEED = 42


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Results depend only on these settings and the data, not on cluster size.

    Each batch is split across ``workers`` tasks, whose weights are averaged every ``steps_per_sync`` batches. Increase
    ``workers`` and ``batch_size`` together to scale out. ``monitor_share`` is the fraction of training rows used to
    compute AUC after each epoch.
    """

    hidden_dim: int = 512
    embed_dim: int = 128
    learning_rate: float = 1e-3
    weight_decay: float = 1e-5
    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    monitor_share: float = VALIDATION_SHARE
    seed: int = SEED
    excluded_columns: tuple[str, ...] = ()
    workers: int = 8
    steps_per_sync: int = 128

    def __post_init__(self) -> None:
        positive_fields = (
            "hidden_dim",
            "embed_dim",
            "learning_rate",
            "epochs",
            "batch_size",
            "workers",
            "steps_per_sync",
        )
        for name in positive_fields:
            if getattr(self, name) <= 0:
                raise InputError(f"{name} must be above 0")
        if not 0 < self.monitor_share <= 1:
            raise InputError("monitor_share must be above 0 and at most 1")
