import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tastegrid.llm.bit_slices import find_near_pairs
from tastegrid.llm.components import connected_components
from tastegrid.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
    build_key_masks,
)
from tests.llm.corpus import (
    by_id,
    create_documents,
    preserves_conflicting_columns,
    create_edge_case_documents,
    generate_text,
    table,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def reference_near_duplicate_pairs(fingerprints, radius):
    return [
        (i, j)
        for j, b in enumerate(fingerprints)
        for i, a in enumerate(fingerprints[:j])
        if (a ^ b).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count):
    """Generate chains and clusters of fingerprints with Hamming distances both within and beyond the match radius."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_within_each_tile(radius):
    fingerprints = generate_clustered_fingerprints(700)
    tile_ends = np.repeat([1, 64, 65, 130, 700], [1, 63, 1, 65, 570])
    pairs = [
        pair
        for batch in find_near_pairs(
            np.array(fingerprints, np.uint64), tile_ends, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == sorted(
        (i, j)
        for i, j in reference_near_duplicate_pairs(fingerprints, radius)
        if j < tile_ends[i]
    )


@pytest.mark.parametrize("fingerprints", [0, 10**8, 10**11])
def test_near_duplicates_share_blocking_key_at_any_corpus_size(fingerprints):
    masks = build_key_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 5000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(60, 100))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    roots = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert [
        roots.get(node, node) for node in range(200)
    ] == reference_connected_components(200, edges)


def test_tiling_skewed_keys_preserves_components(spark, as_if_large):
    fingerprints = generate_clustered_fingerprints(250)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    grouped_df = group_fingerprints(
        table(
            spark, list(enumerate(signed_fingerprints)), "doc_id long, fingerprint long"
        ),
        4,
    )
    assert by_id(grouped_df, "component_id") == reference_connected_components(
        len(fingerprints), reference_near_duplicate_pairs(fingerprints, 4)
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        "ÄB c",
        "äb C",
        "a b c d",
        "A\x0bb c  d",
        "a b c d e",
        "x " * 50 + "y z",
    ]
    texts += [f"{generate_text(i % 3, 500)} {generate_text(i, i)}" for i in range(20)]
    rows = sorted(group_near_duplicates(create_documents(spark, texts)).collect())
    fingerprints = [reference_simhash(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == reference_connected_components(
        len(texts), reference_near_duplicate_pairs(fingerprints, 4)
    )


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark, generate_text(9))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        rows := deduplicated_df.collect()
    )
    short_docs = [(row.doc_id, row.text) for row in rows if row.doc_id != -(2**63)]
    assert len(rows) == 5 and set(short_docs) == {
        (1, None),
        (4, generate_text(9)),
        (4, generate_text(1)),
        (None, generate_text(2)),
    }
    assert drop_near_duplicates(create_documents(spark, [])).collect() == []
