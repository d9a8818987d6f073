"""Triples that share few items take one pass through the item tower's second layer, for the same gradients."""

import numpy as np
import pytest

from tastegrid.kernels.network import TowerShape
from tastegrid.kernels.steps import PAIRWISE, BatchPass, MarginPass, select_forward_pass

TOWER_SHAPE = TowerShape(inputs=6, hidden=16, embed=6)


@pytest.mark.parametrize("tower_count", [1, 2], ids=["learnt users", "user tower"])
@pytest.mark.parametrize(("catalogue", "kind"), [(2000, MarginPass), (50, BatchPass)])
def test_the_cheaper_pass_gives_the_same_loss_and_gradients(
    tower_count, catalogue, kind
):
    random = np.random.default_rng(0)
    weights = TOWER_SHAPE.random_weights(tower_count, seed=0)
    users, items = (
        random.normal(size=(rows, TOWER_SHAPE.inputs)) for rows in (100, catalogue)
    )
    batch = random.integers(0, [len(users), catalogue, catalogue], (256, 3))
    arguments = (
        [TOWER_SHAPE.tower(flat) for flat in weights],
        users,
        items,
        batch,
        PAIRWISE,
    )
    cheapest = select_forward_pass(*arguments)
    outcomes = []
    assert isinstance(cheapest, kind)
    for forward in (cheapest, BatchPass(*arguments)):
        gradient = np.full_like(weights, np.nan)
        at_users = forward.backward(0.1, [TOWER_SHAPE.tower(flat) for flat in gradient])
        outcomes.append(
            (forward.loss, forward.scores, forward.user_rows, at_users, gradient)
        )
    for found, expected in zip(*outcomes):
        np.testing.assert_allclose(found, expected, rtol=0, atol=1e-12, equal_nan=False)
