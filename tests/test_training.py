"""Test training for parity with a sequential reference, determinism, model quality and recovery from interruption."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tastegrid.kernels.network import adam_step
from tastegrid.kernels.steps import BatchPass
from tastegrid.model import Progress
from tastegrid.operators.shards import ShardLayout, Shard
from tastegrid.plans import (
    evaluation_sql,
)
from tastegrid.plans.inputs import InputTables
from tastegrid.settings import TrainingSettings
from tests.compare import run_sql
from tests.helpers import (
    collect_sorted_rows,
)

SMALL_TRAINING_SETTINGS = TrainingSettings(
    hidden_dim=16, embed_dim=8, epochs=3, batch_size=64, learning_rate=0.01
)


@pytest.fixture(scope="module")
def prepared(spark, awkward_data):
    return InputTables(spark, awkward_data).training_data(review_ids=True)


@pytest.fixture(scope="module")
def chance_recall(sample_data) -> float:
    candidates_by_user = (
        run_sql(evaluation_sql.RELEVANT_ITEM_RANKS, sample_data)
        .to_pandas()
        .groupby("user_id")
        .candidates
    )
    return (
        10
        * candidates_by_user.size()
        / candidates_by_user.first()
        / candidates_by_user.size().clip(upper=10)
    ).mean()


def collect_ids_and_matrix(vectors_df) -> tuple[list[str], np.ndarray]:
    ids, vectors = zip(*collect_sorted_rows(vectors_df))
    return list(ids), np.array(vectors)


def reference_training_step(
    progress: Progress,
    users,
    items,
    batch,
    objective,
    step: int,
    settings: TrainingSettings,
) -> float:
    """Apply one sequential update to ``progress`` in place and return the summed loss before the update."""
    gradient = np.empty_like(progress.state[0])
    forward_pass = BatchPass(
        [progress.shape.tower(flat) for flat in progress.state[0]],
        users,
        items,
        batch,
        objective,
    )
    forward_pass.backward(
        1 / len(batch), [progress.shape.tower(flat) for flat in gradient]
    )
    adam_step(
        progress.state, gradient, step, settings.learning_rate, settings.weight_decay
    )
    return forward_pass.loss


def collect_shards(examples) -> list[Shard]:
    return [
        shard
        for shard, _ in Shard.each(examples.shards(1).frame.toArrow().to_batches())
    ]


@pytest.mark.parametrize(
    ("rows", "updates"),
    [(2048, 1), (262_144, 128), (262_145, 129), (33_000_000, 16_114)],
)
def test_each_batch_maps_to_one_sequential_update_for_any_row_count(rows, updates):
    defaults = TrainingSettings()
    layout = ShardLayout(
        rows, defaults.batch_size, defaults.steps_per_sync, defaults.workers
    )
    assert [
        batch for round_no in range(layout.rounds) for batch in layout.batches(round_no)
    ] == list(range(updates))
    assert layout.shards == defaults.workers * layout.rounds


def test_rows_are_reshuffled_across_rounds_each_epoch(prepared):
    triples = prepared.triples(
        replace(SMALL_TRAINING_SETTINGS, epochs=20, steps_per_sync=3, batch_size=16)
    )
    rounds_by_pair = defaultdict(set)
    for shard in collect_shards(triples):
        for user, item, _ in np.concatenate(shard.examples):
            rounds_by_pair[
                shard.users[user].tobytes(), shard.items[item].tobytes()
            ].add(shard.number // SMALL_TRAINING_SETTINGS.workers)
    assert all(len(rounds) > 1 for rounds in rounds_by_pair.values())
