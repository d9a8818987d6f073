"""A retrieval task holds one copy of its candidates, and little else that grows with them."""

import tracemalloc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.kernels.arrays import iter_slices, to_vectors
from tastegrid.kernels.network import TowerShape
from tastegrid.kernels.ranking import quantize_scores, top_matches
from tastegrid.operators import retrieval
from tastegrid.operators.block_scan import Block
from tastegrid.streaming.serving import stream_recommend_requests

TOWER_SHAPE = TowerShape(inputs=64, hidden=16, embed=128)
TOWER = TOWER_SHAPE.tower(TOWER_SHAPE.random_weights(1, seed=0)[0])


def measure_peak_memory(step: Callable) -> tuple[object, int]:
    """The result of ``step``, and the most bytes that Python and NumPy had allocated while it ran."""
    tracemalloc.start()
    try:
        return step(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def iter_task_batches(ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Batches as a task gets them: all columns of one lie in a single buffer."""
    for rows in iter_slices(len(ids), 500):
        batch = pa.record_batch(
            {"item": ids[rows], "vector": to_vectors(vectors[rows])}
        )
        yield pa.ipc.read_record_batch(batch.serialize().to_pybytes(), batch.schema)


@pytest.mark.parametrize("tower", [None, TOWER], ids=["embeddings", "inputs"])
def test_candidates_are_gathered_without_a_second_copy(tower):
    random = np.random.default_rng(0)
    ids = random.permutation(20_000)
    vectors = random.normal(size=(20_000, TOWER_SHAPE.inputs))
    arguments = [tower] if tower else []
    Block.gather(iter_task_batches(ids[:1], vectors[:1]), *arguments)
    block, peak = measure_peak_memory(
        lambda: Block.gather(iter_task_batches(ids, vectors), *arguments)
    )
    assert block.rows["item"].to_pylist() == list(range(20_000))
    np.testing.assert_allclose(
        block.matrix[ids], tower.embed(vectors) if tower else vectors, atol=1e-12
    )
    assert peak < 1.4 * block.matrix.nbytes


def reference_top_k_indices(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> list[int]:
    return (
        np.argsort(-quantize_scores(queries @ candidates.T), axis=1, kind="stable")[
            :, :k
        ]
        .ravel()
        .tolist()
    )


def test_a_search_takes_no_more_memory_for_more_candidates():
    random = np.random.default_rng(1)
    spread = 0.95 ** np.arange(64)
    queries, candidates = (
        random.normal(size=(rows, 64)) * spread for rows in (20, 100_000)
    )
    _, few = measure_peak_memory(lambda: top_matches(queries, candidates[:10_000], 10))
    found, many = measure_peak_memory(lambda: top_matches(queries, candidates, 10))
    assert found.columns.tolist() == reference_top_k_indices(queries, candidates, 10)
    assert many < 1.2 * few


def test_many_close_rivals_are_scored_without_copying_all_their_vectors():
    random = np.random.default_rng(2)
    queries = 1 + random.normal(0, 0.01, (240, 128))
    candidates = random.normal(0, 0.01, (8192, 128))
    candidates[::60] += 1
    found, peak = measure_peak_memory(lambda: top_matches(queries, candidates, 30))
    assert found.columns.tolist() == reference_top_k_indices(queries, candidates, 30)
    assert peak < 14 << 20
