"""Loss and gradient computation for one mini-batch of a shard's training examples.

Each example is a row of integers: a row index into the shard's user matrix, one or more row indices into the item
matrix, and any additional arguments of the loss function.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tastegrid.kernels.arrays import iter_slices, sum_rows_by_group
from tastegrid.kernels.network import (
    ITEM,
    USER,
    Tower,
    adam_step,
    cross_entropy,
    pairwise_loss,
)

USER_VECTOR_INIT_SCALE = 0.01
FOLD_BATCH_SIZE = 128
# ``MarginPass`` is cheaper when a batch has at least this many triples and this many distinct items per triple.
FEWEST_MARGIN_ROWS, FEWEST_MARGIN_ITEMS = 128, 1.5


class Objective(NamedTuple):
    """The signs used to sum an example's item scores, and a function returning the loss and gradient of that sum."""

    signs: tuple[int, ...]
    loss: Callable[..., tuple[np.ndarray, np.ndarray]]


PAIRWISE = Objective((1, -1), pairwise_loss)
CROSS_ENTROPY = Objective((1,), cross_entropy)


class BatchPass:
    """A forward pass that embeds each distinct user and item once.

    Without a user tower, the rows of ``users`` are used directly as the user embeddings.
    """

    def __init__(
        self,
        towers: list[Tower],
        users: np.ndarray,
        items: np.ndarray,
        batch: np.ndarray,
        objective: Objective,
    ):
        self._towers = towers
        self._signs = objective.signs
        self.user_rows, self._user_at = np.unique(batch[:, 0], return_inverse=True)
        item_rows, self._item_at = np.unique(
            batch[:, 1 : 1 + len(objective.signs)].T.ravel(), return_inverse=True
        )
        self._inputs = {ITEM: items[item_rows], USER: users[self.user_rows]}
        self._hidden, embeddings = {}, dict(self._inputs)
        for side, tower in enumerate(towers):
            self._hidden[side], embeddings[side] = tower.forward(self._inputs[side])
        self._user = embeddings[USER][self._user_at]
        item_indices = np.split(self._item_at, len(objective.signs))
        self._item = sum(
            sign * embeddings[ITEM][indices]
            for sign, indices in zip(objective.signs, item_indices)
        )
        self.scores = np.einsum("ij,ij->i", self._user, self._item).astype(np.float64)
        losses, self._slopes = objective.loss(
            self.scores, *batch[:, 1 + len(objective.signs) :].T
        )
        self.loss = losses.sum()

    def backward(self, scale: float, gradients: list[Tower]) -> np.ndarray:
        """Backpropagate ``scale`` times the summed loss into ``gradients`` and return the user embedding gradients."""
        score_grads = (scale * self._slopes).astype(self._user.dtype)[:, None]
        item_grads = np.concatenate(
            [(sign * score_grads) * self._user for sign in self._signs]
        )
        embedding_grads = {
            ITEM: sum_rows_by_group(item_grads, self._item_at, len(self._inputs[ITEM])),
            USER: sum_rows_by_group(
                score_grads * self._item, self._user_at, len(self.user_rows)
            ),
        }
        for side, (tower, gradient) in enumerate(zip(self._towers, gradients)):
            tower.backward(
                self._inputs[side], self._hidden[side], embedding_grads[side], gradient
            )
        return embedding_grads[USER]


class MarginPass:
    """An alternative to ``BatchPass`` for triples that share few items.

    The item tower's second layer is linear, so it is applied once per triple, to the difference between the hidden
    activations of the two items. Its bias cancels out.
    """

    def __init__(
        self,
        towers: list[Tower],
        users: np.ndarray,
        items: np.ndarray,
        batch: np.ndarray,
    ):
        self._towers = towers
        self.user_rows, self._user_at = np.unique(batch[:, 0], return_inverse=True)
        self._inputs = {
            ITEM: items[batch[:, 1:].T.ravel()],
            USER: users[self.user_rows],
        }
        self._hidden, embeddings = {
            ITEM: towers[ITEM].activate(self._inputs[ITEM])
        }, self._inputs[USER]
        if len(towers) > USER:
            self._hidden[USER], embeddings = towers[USER].forward(embeddings)
        self._difference = np.subtract(*np.split(self._hidden[ITEM], 2))
        self._user, self._item = (
            embeddings[self._user_at],
            self._difference @ towers[ITEM].output_weights.T,
        )
        self.scores = np.einsum("ij,ij->i", self._user, self._item).astype(np.float64)
        losses, self._slopes = pairwise_loss(self.scores)
        self.loss = losses.sum()

    def backward(self, scale: float, gradients: list[Tower]) -> np.ndarray:
        """Backpropagate ``scale`` times the summed loss into ``gradients`` and return the user embedding gradients."""
        score_grads = (scale * self._slopes).astype(self._user.dtype)[:, None]
        item_grads = score_grads * self._user
        item_tower_grads = gradients[ITEM]
        np.matmul(item_grads.T, self._difference, out=item_tower_grads.output_weights)
        item_tower_grads.output_bias[:] = 0
        difference_grads = item_grads @ self._towers[ITEM].output_weights
        hidden_grads = np.concatenate([difference_grads, -difference_grads])
        hidden_grads *= self._hidden[ITEM] > 0
        np.matmul(
            hidden_grads.T, self._inputs[ITEM], out=item_tower_grads.hidden_weights
        )
        hidden_grads.sum(axis=0, out=item_tower_grads.hidden_bias)
        user_grads = sum_rows_by_group(
            score_grads * self._item, self._user_at, len(self.user_rows)
        )
        if len(self._towers) > USER:
            self._towers[USER].backward(
                self._inputs[USER], self._hidden[USER], user_grads, gradients[USER]
            )
        return user_grads


def select_forward_pass(
    towers: list[Tower],
    users: np.ndarray,
    items: np.ndarray,
    batch: np.ndarray,
    objective: Objective,
) -> BatchPass | MarginPass:
    """Return the cheaper forward pass for the batch. Both produce the same loss and gradients."""
    has_enough_triples = objective == PAIRWISE and len(batch) >= FEWEST_MARGIN_ROWS
    if has_enough_triples and len(np.unique(batch[:, 1:])) >= FEWEST_MARGIN_ITEMS * len(
        batch
    ):
        return MarginPass(towers, users, items, batch)
    return BatchPass(towers, users, items, batch, objective)


def forward_backward_by_item(
    towers: list[Tower],
    users: np.ndarray,
    items: np.ndarray,
    batch: np.ndarray,
    gradients: list[Tower],
) -> np.ndarray:
    """Score labelled examples sorted by item, and write the gradients of their summed cross-entropy to ``gradients``.

    The user tower's second layer is linear, so it is folded into each item's embedding. Only the user tower's first
    layer then runs per example; everything else is computed once per item.
    """
    user_tower = towers[USER]
    user_tower_grads = gradients[USER]
    item_rows, item_indices = np.unique(batch[:, 1], return_inverse=True)
    item_hidden, embeddings = towers[ITEM].forward(items[item_rows])
    folded = embeddings @ user_tower.output_weights
    scores = (embeddings @ user_tower.output_bias)[item_indices]
    score_grads = np.empty(len(batch))
    folded_grads = np.zeros_like(folded)
    user_tower_grads.hidden_weights[:] = user_tower_grads.hidden_bias[:] = 0
    for rows in iter_slices(len(batch), FOLD_BATCH_SIZE):
        inputs = users[batch[rows, 0]]
        hidden = user_tower.activate(inputs)
        item_slice = slice(item_indices[rows.start], item_indices[rows.stop - 1] + 1)
        item_mask = item_indices[rows, None] == np.arange(
            item_slice.start, item_slice.stop
        )
        scores[rows] += (hidden @ folded[item_slice].T)[item_mask]
        _, score_grads[rows] = cross_entropy(scores[rows], *batch[rows, 2:].T)
        product_grads = item_mask * score_grads[rows, None]
        folded_grads[item_slice] += product_grads.T @ hidden
        hidden_grads = np.dot(product_grads, folded[item_slice])
        hidden_grads *= hidden > 0
        user_tower_grads.hidden_weights[:] += hidden_grads.T @ inputs
        user_tower_grads.hidden_bias[:] += hidden_grads.sum(axis=0)
    item_score_grads = np.bincount(item_indices, score_grads)
    user_tower_grads.output_weights[:] = embeddings.T @ folded_grads
    user_tower_grads.output_bias[:] = item_score_grads @ embeddings
    embedding_grads = folded_grads @ user_tower.output_weights.T + np.outer(
        item_score_grads, user_tower.output_bias
    )
    towers[ITEM].backward(
        items[item_rows], item_hidden, embedding_grads, gradients[ITEM]
    )
    return scores


class UserVectors(NamedTuple):
    """A shard's trainable user embeddings, stacked with their two Adam moments, and the update count per user."""

    state: np.ndarray
    updates: np.ndarray

    @classmethod
    def near_zero(
        cls, users: int, embedding_dim: int, rng: np.random.Generator
    ) -> "UserVectors":
        state = np.zeros((3, users, embedding_dim), np.float32)
        state[0] = rng.normal(0, USER_VECTOR_INIT_SCALE, (users, embedding_dim))
        return cls(state, np.zeros((users, 1), np.float32))

    @property
    def vectors(self) -> np.ndarray:
        return self.state[0]

    def step(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        learning_rate: float,
        decay: float,
    ) -> None:
        """Apply a sparse Adam step that updates only the users in the batch."""
        self.updates[rows] += 1
        batch_state = self.state[:, rows]
        adam_step(batch_state, gradients, self.updates[rows], learning_rate, decay)
        self.state[:, rows] = batch_state

    def adopt(self, rows: np.ndarray, shared: "UserVectors") -> None:
        """Copy the ``shared`` users into this shard. ``rows`` holds their local indices, or -1 for absent users."""
        present = rows >= 0
        self.state[:, rows[present]] = shared.state[:, present]
        self.updates[rows[present]] = shared.updates[present]

    def weighted(self, rows: np.ndarray, example_users: np.ndarray) -> list[np.ndarray]:
        """Return example counts and count-weighted state and updates for the users at ``rows``; 0 for absent users."""
        example_counts = np.bincount(
            example_users, minlength=len(self.updates) + 1
        ).astype(np.float32)[rows, None]
        state = np.pad(self.state, ((0, 0), (0, 1), (0, 0)))
        updates = np.pad(self.updates, ((0, 1), (0, 0)))
        return [
            example_counts,
            state[:, rows] * example_counts,
            updates[rows] * example_counts,
        ]

    def average(
        self,
        example_counts: np.ndarray,
        weighted_state: np.ndarray,
        weighted_updates: np.ndarray,
    ) -> None:
        """Store the average from the workers' ``weighted`` sums for a round. Users with no examples are unchanged."""
        has_examples = example_counts[:, 0] > 0
        self.state[:, has_examples] = (
            weighted_state[:, has_examples] / example_counts[has_examples]
        )
        self.updates[has_examples] = (
            weighted_updates[has_examples] / example_counts[has_examples]
        )
