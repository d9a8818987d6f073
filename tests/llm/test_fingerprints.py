import pytest
from pyspark.sql.functions import array, col

from tastegrid.errors import InputError
from tastegrid.llm.fingerprints import (
    SketchSettings,
    format_sketch,
    estimate_containment,
    merge_sketches,
    estimate_jaccard,
    with_containment,
    with_sketch,
)
from tests.llm.corpus import (
    by_id,
    create_documents,
    preserves_conflicting_columns,
    create_edge_case_documents,
    generate_text,
    table,
)

UNSAMPLED_SETTINGS = SketchSettings(scale=1)


def extract_shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def compare_text_pairs(spark, pairs, settings=SketchSettings()):
    pairs_df = table(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, one string, other string",
    )
    sketches_df = with_sketch(
        with_sketch(pairs_df, settings, "one", "a"), settings, "other", "b"
    )
    metrics = array(
        estimate_jaccard(col("a"), col("b")), estimate_containment(col("a"), col("b"))
    )
    return by_id(sketches_df.withColumn("figures", metrics), "figures")


def test_unsampled_sketches_give_exact_jaccard_and_containment(spark):
    pairs = [
        (generate_text(1), generate_text(1, 30)),
        (generate_text(1, 30), generate_text(1).upper()),
        (generate_text(1), generate_text(2)),
        ("a b", "a b c"),
    ]
    for (left, right), metrics in zip(
        pairs, compare_text_pairs(spark, pairs, UNSAMPLED_SETTINGS)
    ):
        intersection_size = len(extract_shingles(left) & extract_shingles(right))
        assert metrics == pytest.approx(
            [
                intersection_size
                / len(extract_shingles(left) | extract_shingles(right)),
                intersection_size / len(extract_shingles(left)),
            ]
        )


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    docs = create_documents(spark, [generate_text(1, 4000)])
    (unsampled,), (sampled,) = by_id(
        with_sketch(docs, UNSAMPLED_SETTINGS), "sketch"
    ), by_id(with_sketch(docs), "sketch")
    assert sampled.hashes == [
        value for value in unsampled.hashes if value + 2**63 < 2**64 // 8
    ]
    assert len(sampled.hashes) == pytest.approx(len(unsampled.hashes) / 8, rel=0.15)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    quote = generate_text(1, 600)
    book = f"{generate_text(2, 20_000)} {quote} {generate_text(3, 20_000)}"
    (jaccard, containment), (_, partial_containment) = compare_text_pairs(
        spark, [(quote, book), (f"{quote} {generate_text(4, 600)}", book)]
    )
    assert containment == 1 and jaccard < 0.03
    assert partial_containment == pytest.approx(0.5, abs=0.12)


def test_merged_sketch_is_union_of_input_sketches(spark, as_if_large):
    reference_docs = with_sketch(
        create_documents(
            spark, [generate_text(1, 400), generate_text(2, 400), generate_text(2, 400)]
        )
    )
    merged = merge_sketches(reference_docs, ["source"])
    expected_hashes = {
        value for sketch in by_id(reference_docs, "sketch") for value in sketch.hashes
    }
    assert sorted(row.hash for row in merged.collect()) == sorted(expected_hashes)
    query_docs = with_sketch(
        create_documents(
            spark,
            [
                generate_text(2, 200),
                f"{generate_text(1, 300)} {generate_text(2, 300)}",
                generate_text(3, 200),
                None,
            ],
        )
    )
    assert by_id(with_containment(query_docs, merged), "containment") == pytest.approx(
        [1, 1, 0, 0], abs=0.04
    )


def test_texts_with_empty_sketches_match_only_if_words_are_equal(spark):
    pairs = [
        (None, ""),
        (None, "word"),
        ("one two", "One\ttwo"),
        ("one two", "one three"),
    ]
    assert compare_text_pairs(spark, pairs, SketchSettings(scale=2**40)) == [
        [1, 1],
        [0, 0],
        [1, 1],
        [0, 0],
    ]


def test_handles_edge_cases(spark):
    rows = (
        with_sketch(create_edge_case_documents(spark, generate_text(9)))
        .withColumn("printed", format_sketch(col("sketch")))
        .collect()
    )
    assert len(rows) == 9 and preserves_conflicting_columns(rows)
    assert len({row.printed for row in rows}) == 5
    assert all(len(row.printed) == 17 + 16 * len(row.sketch.hashes) for row in rows)
    assert with_sketch(create_documents(spark, [])).collect() == []
    with pytest.raises(InputError):
        SketchSettings(scale=0)
