import numpy as np

from tastegrid.llm.boosting import BoostingSettings, fit_forest
from tastegrid.llm.quality import (
    STATISTIC_NAMES,
    fit_quality,
    score_quality,
    with_statistics,
)
from tests.llm.corpus import (
    by_id,
    create_documents,
    preserves_conflicting_columns,
    create_edge_case_documents,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"


def walk(forest, row):
    logit = forest.base
    for features, thresholds, leaves in zip(
        forest.feature, forest.threshold, forest.leaf
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        logit += leaves[node - len(features)]
    return 1 / (1 + np.exp(-logit))


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)).astype(int)
    forest = fit_forest(
        features[:2000], labels[:2000], BoostingSettings(feature_share=1)
    )
    scores = forest.probability(features[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.97
    np.testing.assert_allclose(
        scores[:50], [walk(forest, row) for row in features[2000:2050]]
    )


def test_computes_statistics_for_short_text(spark):
    (values,) = by_id(
        with_statistics(create_documents(spark, ["Go go go.\n12 $$"])), "statistics"
    )
    stats = dict(zip(STATISTIC_NAMES, values, strict=True))
    assert (stats["word_length"], stats["plain_words"], stats["finished_lines"]) == (
        11 / 5,
        2 / 5,
        1 / 2,
    )
    assert (stats["upper_share"], stats["digit_share"], stats["symbol_share"]) == (
        1 / 15,
        2 / 15,
        2 / 15,
    )


def test_classifies_quality_of_held_out_documents(spark):
    transforms = [
        str,
        lambda text: text.upper().replace(" ", "!! "),
        str,
        lambda text: f"{text.split()[0]} " * 60,
    ]
    stats_df = with_statistics(
        create_documents(
            spark,
            [
                transforms[i % 4](generate_text(i, 30 + i * 37 % 160))
                for i in range(160)
            ],
        )
    )
    labels_df = table(spark, [(i, 1 - i % 2) for i in range(120)], LABELS_SCHEMA)
    scored_df = score_quality(
        stats_df, fit_quality(stats_df, labels_df, max_labels=100)
    )
    assert by_id(scored_df, "predicted")[120:] == [1, 0] * 20


def test_handles_edge_case_rows(spark):
    stats_df = with_statistics(create_edge_case_documents(spark, "😀 text"))
    labels_df = table(
        spark,
        [(1, 0), (2, None), (3, 7), (4, 1), (4, 0), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    rows = score_quality(stats_df, fit_quality(stats_df, labels_df)).collect()
    assert (
        len(rows) == 9
        and preserves_conflicting_columns(rows)
        and all(0 <= row.score <= 1 for row in rows)
    )
    unlabelled_model = fit_quality(stats_df, labels_df.limit(0))
    assert {
        row.score for row in score_quality(stats_df, unlabelled_model).collect()
    } == {0.5}
    empty_df = with_statistics(create_documents(spark, []))
    assert score_quality(empty_df, fit_quality(empty_df, labels_df)).collect() == []
