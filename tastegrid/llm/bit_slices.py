"""Bit-sliced Hamming distance comparison of 64-bit fingerprints, for use inside a task.

Fingerprints are transposed into bit planes: word w of plane b holds bit b of fingerprints 64w to 64w + 63, one per
lane. One XOR compares a query bit with 64 fingerprints, and the 64 distances are also stored as planes and accumulated
with carry-save adders. A block of 64 is pruned as soon as all its distances exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

BITS = LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
BLOCKS_PER_BATCH = 1 << 14
# Blocks are pruned after each round of planes. A round takes every eighth bit, as adjacent bits may be a shared key.
PLANE_ROUNDS = np.arange(BITS, dtype=np.uint64).reshape(8, 8).T


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view(np.uint64)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def find_near_pairs(
    fingerprints: np.ndarray, end_indices: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs i < j < ``end_indices[i]`` within Hamming distance ``radius``, in bounded-size batches."""
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_block = (indices + 1) // LANES
    block_counts = np.where(
        indices + 1 < end_indices, (end_indices - 1) // LANES - first_block + 1, 0
    )
    cumulative_blocks = np.cumsum(block_counts)
    for start in range(0, block_counts.sum(), BLOCKS_PER_BATCH):
        flat_indices = np.arange(
            start, min(start + BLOCKS_PER_BATCH, cumulative_blocks[-1])
        )
        query = np.searchsorted(cumulative_blocks, flat_indices, side="right")
        block = (
            first_block[query]
            + flat_indices
            - (cumulative_blocks[query] - block_counts[query])
        )
        excluded = _low_lane_mask(query + 1 - LANES * block) | ~_low_lane_mask(
            end_indices[query] - LANES * block
        )
        query, block, match_mask = _compare_blocks(
            fingerprints, planes, query, block, excluded, radius
        )
        match_idx, lane = np.nonzero(unpack_bits(match_mask))
        yield query[match_idx], LANES * block[match_idx] + lane


def find_component_roots(
    fingerprints: np.ndarray, end_indices: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, with edges from ``find_near_pairs``."""
    parent = np.arange(len(fingerprints))
    for low, high in find_near_pairs(fingerprints, end_indices, radius):
        while len(low):
            left = _find_roots(parent, low)
            right = _find_roots(parent, high)
            low = np.minimum(left, right)[left != right]
            high = np.maximum(left, right)[left != right]
            np.minimum.at(parent, high, low)
    return _find_roots(parent, np.arange(len(parent)))


def _compare_blocks(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, block) pairs with at least one lane within the radius, and a bitmask of those lanes."""
    # Initialise the counters so that they overflow as soon as a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counters = [
        np.full(len(query), ALL_LANES if initial_count >> i & 1 else 0, np.uint64)
        for i in range(width)
    ]
    for bits in PLANE_ROUNDS:
        query_fingerprints = fingerprints[query]
        diff_planes = [
            planes[bit][block] ^ ((query_fingerprints >> bit & 1) * ALL_LANES)
            for bit in bits
        ]
        for first, second in zip(diff_planes[::2], diff_planes[1::2]):
            partial_sum = first ^ second
            counters[0], carry = counters[0] ^ partial_sum, (first & second) | (
                counters[0] & partial_sum
            )
            for i in range(1, width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            excluded = excluded | carry
        active = np.flatnonzero(excluded != ALL_LANES)
        query, block, excluded, counters = (
            query[active],
            block[active],
            excluded[active],
            [counter[active] for counter in counters],
        )
    return query, block, ~excluded


def _low_lane_mask(count: np.ndarray) -> np.ndarray:
    shift = np.clip(count, 0, LANES - 1).astype(np.uint64)
    return np.where(count >= LANES, ALL_LANES, (np.uint64(1) << shift) - np.uint64(1))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes
