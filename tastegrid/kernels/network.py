"""Per-batch forward and backward passes for the towers, pairwise and cross-entropy losses, and the Adam update."""

from typing import NamedTuple

import numpy as np

from tastegrid.kernels.arrays import iter_slices

# Added inside the logarithm of the pairwise loss, capping the loss per triple at about 18.42.
PAIRWISE_EPSILON = 1e-8
# Adam's moment decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-8

# Row indices into the weight matrix, which stores one flattened tower per row.
ITEM, USER = 0, 1
EMBED_BATCH_SIZE = 256


class Tower(NamedTuple):
    """A two-layer MLP (linear, ReLU, linear). Weight matrices have one row per output unit."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def activate(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the hidden activations."""
        hidden = inputs @ self.hidden_weights.T
        hidden += self.hidden_bias
        return np.maximum(hidden, 0, out=hidden)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the hidden activations and embeddings."""
        hidden = self.activate(inputs)
        embeddings = hidden @ self.output_weights.T
        embeddings += self.output_bias
        return hidden, embeddings

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Compute embeddings in small batches so the hidden activations fit in the CPU cache."""
        embeddings = np.empty(
            (len(inputs), len(self.output_bias)),
            np.result_type(inputs, self.output_bias),
        )
        for batch in iter_slices(len(inputs), EMBED_BATCH_SIZE):
            embeddings[batch] = self.forward(inputs[batch])[1]
        return embeddings

    def backward(
        self,
        inputs: np.ndarray,
        hidden: np.ndarray,
        grad_output: np.ndarray,
        gradient: "Tower",
    ) -> None:
        """Backpropagate ``grad_output``, the loss gradient with respect to the embeddings, overwriting ``gradient``."""
        np.matmul(grad_output.T, hidden, out=gradient.output_weights)
        grad_output.sum(axis=0, out=gradient.output_bias)
        grad_hidden = grad_output @ self.output_weights
        grad_hidden *= hidden > 0
        np.matmul(grad_hidden.T, inputs, out=gradient.hidden_weights)
        grad_hidden.sum(axis=0, out=gradient.hidden_bias)


class TowerShape(NamedTuple):
    """The layer dimensions of a tower."""

    inputs: int
    hidden: int
    embed: int

    def tower(self, flat_weights: np.ndarray) -> Tower:
        """Build a tower whose weights and biases are views into ``flat_weights``."""
        offsets = np.cumsum(
            [self.hidden * self.inputs, self.hidden, self.embed * self.hidden]
        )
        w1, b1, w2, b2 = np.split(flat_weights, offsets)
        return Tower(w1.reshape(self.hidden, -1), b1, w2.reshape(self.embed, -1), b2)

    def random_weights(self, num_towers: int, seed: int) -> np.ndarray:
        """Initialise one flat weight row per tower, sampling each layer uniformly within ``+/- 1 / sqrt(fan_in)``."""
        sizes = [self.hidden * (self.inputs + 1), self.embed * (self.hidden + 1)]
        bounds = np.repeat([self.inputs**-0.5, self.hidden**-0.5], sizes)
        return np.random.default_rng(seed).uniform(
            -bounds, bounds, (num_towers, len(bounds))
        )


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def pairwise_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each triple's BPR loss and its gradient with respect to the margin (positive minus negative score)."""
    probs = sigmoid(margins)
    return -np.log(probs + PAIRWISE_EPSILON), probs * (probs - 1) / (
        probs + PAIRWISE_EPSILON
    )


def cross_entropy(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's total binary cross-entropy and gradient, given its positive and negative example counts."""
    losses = positives * np.logaddexp(0, -scores) + negatives * np.logaddexp(0, scores)
    return losses, (positives + negatives) * sigmoid(scores) - positives


def adam_step(
    state: np.ndarray,
    gradient: np.ndarray,
    step: float | np.ndarray,
    rate: float,
    decay: float,
) -> None:
    """Apply an in-place Adam update to ``state`` (stacked weights, first and second moments). Overwrites ``gradient``.

    ``decay`` scales an L2 penalty added to the gradient. ``step`` is 1-based and may differ by row.
    """
    weights, first_moment, second_moment = state
    gradient += decay * weights
    first_moment *= ADAM_BETA_1
    first_moment += (1 - ADAM_BETA_1) * gradient
    np.square(gradient, out=gradient)
    second_moment *= ADAM_BETA_2
    second_moment += (1 - ADAM_BETA_2) * gradient
    denominator = np.sqrt(second_moment, out=gradient)
    denominator *= (1 - ADAM_BETA_2**step) ** -0.5
    denominator += ADAM_EPSILON
    update = np.divide(first_moment, denominator, out=gradient)
    update *= rate / (1 - ADAM_BETA_1**step)
    weights -= update
