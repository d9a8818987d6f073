import math
import random
from collections import Counter

import numpy as np
import pytest

from tastegrid.llm.mixing import (
    MixSettings,
    assign_copies,
    allocate_capped_targets,
    mix_documents,
)
from tests.helpers import LARGE_DATA_CONF, session_settings
from tests.llm.corpus import (
    by_id,
    create_documents,
    preserves_conflicting_columns,
    create_edge_case_documents,
    table,
)


def generate_skewed_corpus():
    rng = random.Random(0)
    sources = ["b"] * 200 + ["a"] * 40 + ["B"] * 120 + ["é"] * 60 + [None] * 180
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1) + 1), source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert allocate_capped_targets(
        np.array([10, 35, 55]), np.array([5.0, 2, 1]), 150, 2
    ).tolist() == [20, 70, 60]
    assert allocate_capped_targets(
        np.array([60, 20, 20]), np.array([5.0, 2, 1]), 80, 2
    ).tolist() == [50, 20, 10]
    assert allocate_capped_targets(
        np.array([0, 10, 10]), np.array([5.0, 2, 0]), 90, 2
    ).tolist() == [0, 20, 0]


def test_rates_are_exponentially_tilted_and_sampled_sizes_approximate_targets(spark):
    rows = assign_copies(table(spark, generate_skewed_corpus())).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    # Sources are sorted by code point with nulls last, so the weights are B 5, a 2, b 1, é 5 and null 2.
    source_sizes = np.array(
        [
            sum(row.size for row in rows if row.source == name)
            for name in ("B", "a", "b", "é", None)
        ]
    )
    expected = allocate_capped_targets(
        source_sizes, np.array([5.0, 2, 1, 5, 2]), 1.5 * source_sizes.sum(), 2
    )
    assert [targets[name] for name in ("B", "a", "b", "é", None)] == pytest.approx(
        expected
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-6
        )
        assert (
            len(
                {
                    round(math.log(row.rate) / row.size, 9)
                    for row in source_rows
                    if row.rate < 2
                }
            )
            <= 1
        )
        assert all(
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 2
            for row in source_rows
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.005
        )


def test_copies_are_independent_of_partitioning_and_row_order(spark):
    settings = MixSettings({"a": 1, "b": 4, None: 1}, budget=1.0, max_copies=3)
    baseline_copies = by_id(
        assign_copies(table(spark, generate_skewed_corpus()), settings), "copies"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            by_id(
                assign_copies(
                    table(spark, generate_skewed_corpus()[::-1]).repartition(5),
                    settings,
                ),
                "copies",
            )
            == baseline_copies
        )
    assert max(baseline_copies) == 3
    assert not any(
        copies
        for copies, (_, _, source) in zip(baseline_copies, generate_skewed_corpus())
        if source in ("B", "é")
    )
    mixed_rows = mix_documents(
        table(spark, generate_skewed_corpus()), settings
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {
        doc_id: copies for doc_id, copies in enumerate(baseline_copies) if copies
    }
    assert all(1 <= row.copy <= baseline_copies[row.doc_id] for row in mixed_rows)


def test_handles_edge_cases(spark):
    rows = assign_copies(
        create_edge_case_documents(spark, "one word and\x0btwo more")
    ).collect()
    assert preserves_conflicting_columns(rows)
    assert sorted(row.size for row in rows) == [0, 0, 0, 4, 4, 4, 60, 60, 30_004]
    assert all(row.copies == 0 for row in rows if not row.size)
    assert len({row.copies for row in rows if (row.doc_id, row.size) == (4, 4)}) == 1
    assert mix_documents(create_documents(spark, [])).collect() == []
    assert by_id(assign_copies(create_documents(spark, [None, ""])), "target") == [0, 0]
