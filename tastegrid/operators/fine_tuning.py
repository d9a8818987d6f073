"""Full-batch training in double precision: each step uses the exact gradient over all train rows."""

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import iter_slices
from tastegrid.kernels.network import adam_step, cross_entropy
from tastegrid.kernels.steps import forward_backward_by_item
from tastegrid.model import Model, Progress, broadcast_parameters
from tastegrid.operators.recommender import Recommender
from tastegrid.operators.shards import Placement, Shard, Shards
from tastegrid.operators.splits import TimeSplit
from tastegrid.operators.summing import PART_SCHEMA, add_up, part_row
from tastegrid.operators.training import SCORING_ROWS
from tastegrid.operators.vector_lookup import pack_vectors
from tastegrid.settings import TrainingSettings
from tastegrid.sources.workspace import materialize_and_measure


class TrainingStep(NamedTuple):
    """The model after ``number`` updates, with its mean train and test cross-entropy."""

    number: int
    train_loss: float
    test_loss: float | None
    model: Model


def run_full_batch_steps(
    recommender: Recommender,
    split: TimeSplit,
    num_steps: int,
    settings: TrainingSettings,
) -> Iterator[TrainingStep]:
    """Minimize the mean train cross-entropy of users with a profile using Adam, yielding each step from step 0.

    Rows are aggregated into one weighted example per user-item pair. Each step computes the gradient and both losses
    in a single scan. Examples are sharded by item, so each item is embedded about once per step at any catalog size.
    """
    count_exprs = [
        expr
        for period in ("train", "test")
        for expr in (
            f"{period}_positives",
            f"{period}_reviews - {period}_positives as {period}_negatives",
        )
    ]
    pairs_df = split.of_profiled_users(split.pairs).selectExpr(
        "user_id", "business_id", *count_exprs
    )
    placement = Placement.shuffled(
        pairs_df.selectExpr("*", "xxhash64(user_id, business_id) as draw"), settings
    ).by_item()
    examples_df = placement.examples.frame.selectExpr("* except (draw)", "0 as epoch")
    vectors = (
        pack_vectors(table, np.float64)
        for table in (
            materialize_and_measure(recommender.inputs.users(split.train)),
            recommender.inputs.items,
        )
    )
    shards = placement.pack(
        examples_df, ["business_id"], *vectors, range(1), np.float64
    )
    progress = Progress.of(recommender.model, np.float64)
    with closing(shards.table):
        for step in range(num_steps + 1):
            model = progress.model
            gradient, totals = _compute_gradient_and_losses(shards, model)
            train_loss, train_rows, test_loss, test_rows = totals.tolist()
            yield TrainingStep(
                step,
                train_loss / train_rows,
                test_loss / test_rows if test_rows else None,
                model,
            )
            adam_step(
                progress.state,
                gradient / train_rows,
                step + 1,
                settings.learning_rate,
                settings.weight_decay,
            )


def _compute_gradient_and_losses(shards: Shards, model: Model) -> list[np.ndarray]:
    """Return the summed train gradient, plus the total loss and row count for the train and test periods."""
    weights_bc = broadcast_parameters(shards.frame.sparkSession, model.weights)
    shape = model.shape

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights,) = weights_bc.value
        batch_gradient = np.empty_like(weights)
        towers, gradient_towers = (
            [shape.tower(flat) for flat in matrix]
            for matrix in (weights, batch_gradient)
        )
        for shard, _ in Shard.each(batches):
            gradient = np.zeros_like(weights)
            totals = np.zeros(4)
            examples = shard.examples[0][
                np.argsort(shard.examples[0][:, 1], kind="stable")
            ]
            for batch_slice in iter_slices(len(examples), SCORING_ROWS):
                train_examples, test_counts = np.hsplit(examples[batch_slice], [4])
                scores = forward_backward_by_item(
                    towers, shard.users, shard.items, train_examples, gradient_towers
                )
                gradient += batch_gradient
                for period_totals, counts in zip(
                    totals.reshape(2, 2), (train_examples[:, 2:], test_counts)
                ):
                    period_totals += (
                        cross_entropy(scores, *counts.T)[0].sum(),
                        counts.sum(),
                    )
            yield part_row(shard.number, [gradient, totals])

    sums = add_up(
        shards.frame.select("shard", "arrays").mapInArrow(
            aggregate_shards, PART_SCHEMA
        ),
        shards.layout.shards,
    )
    weights_bc.unpersist()
    return sums
