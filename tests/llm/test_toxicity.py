"""All insults in this module, plain and obfuscated, are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm.lexicon import Lexicon, normalise_words
from tastegrid.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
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


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t ID!OT ídíöt іdіоt ｉｄｉｏｔ id​iot 𝐢𝐝𝐢𝐨𝐭", "idiot " * 7),
        ("1oser l0$er L053R", "loser " * 3),
        ("$cum tr@sh worthle$$ ΜΟRΟΝ", "scum trash worthless moron"),
        ("idiot!! idiot$$$ (idiot) idiot!", "idiot " * 4),
    ],
)
def test_normalises_obfuscated_words(disguised, plain):
    assert normalise_words(disguised) == normalise_words(plain)


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalise_words("room 455, $5 or 1337") == ["room", "455", "5", "or", "1337"]


@given(st.lists(st.sampled_from(["a", "b", "c", "ab"]), max_size=12))
def test_automaton_matches_brute_force_search(words):
    lexicon = Lexicon({"a": 1, "a b": 1, "b c": 1, "c": 1}, ["c a b"])
    spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
        if " ".join(words[start:end]) in {*lexicon.weights, *lexicon.exceptions}
    ]
    maximal_spans = [
        (a, b)
        for a, b in spans
        if not any((c, d) != (a, b) and c <= a and b <= d for c, d in spans)
    ]
    assert lexicon.hits(words) == [
        entry
        for a, b in maximal_spans
        if (entry := " ".join(words[a:b])) in lexicon.weights
    ]


def test_score_is_length_normalised_and_ignores_exception_phrases():
    score = ToxicityModel.of().probability
    assert (
        score("clean the soap scum off the trash can") == score("a scummy idiom") == 0
    )
    assert (
        score("you $cum")
        > score("you trash")
        > 0.3
        > score(f"you scum {generate_text(1, 2000)}")
        > 0
    )


def test_learns_words_missing_from_seed_lexicon(spark):
    slurs = ["grobnik", "zwartel", "plonkus"]
    texts = [
        (
            f"{generate_text(i)} {slurs[i % 3]} {slurs[i % 2]}"
            if i % 5 == 0
            else generate_text(i)
        )
        for i in range(300)
    ]
    docs_df = create_documents(spark, [*texts, f"{generate_text(999)} GR0BN1K zw@rtel"])
    model = fit_toxicity(
        docs_df, table(spark, [(i, int(i % 5 == 0)) for i in range(200)], LABELS_SCHEMA)
    )
    assert by_id(score_toxicity(docs_df, model), "predicted")[200:] == [
        1,
        0,
        0,
        0,
        0,
    ] * 20 + [1]


def test_stems_match_prefixes_and_longer_entries_take_precedence():
    lexicon = ToxicityModel.of(
        {"Moron*": 1, "moronic": 0.5, "*": 1}, ["Moroni"]
    ).lexicon
    assert lexicon.hits(normalise_words("m0rons, oxymoron, Moroni, moronic moron")) == [
        "moron*",
        "moronic",
        "moron*",
    ]


def test_learning_a_stem_requires_multiple_distinct_words(spark):
    suffixes = ["ek", "ur", "ast", "om", "yx"]
    slurs = [f"zwart{suffix}" for suffix in suffixes] + ["worthless"] * 5
    docs_df = create_documents(
        spark,
        [f"{generate_text(i)} {slurs[i // 5 % 10] * (i % 5 == 0)}" for i in range(200)],
    )
    model = fit_toxicity(
        docs_df, table(spark, [(i, int(i % 5 == 0)) for i in range(200)], LABELS_SCHEMA)
    )
    assert model.probability(f"{generate_text(999)} zwartesque") > 0.3
    assert model.probability("worth a worthy word") == 0


def test_does_not_learn_words_that_only_cooccur_with_insults(spark):
    toxic_texts = [
        f"{generate_text(i)} idiot {'zeppelin' * (i < 3)}" for i in range(20)
    ]
    toxic_texts += [f"{generate_text(i)} grobnik" for i in range(20, 23)]
    docs_df = create_documents(
        spark, toxic_texts + [generate_text(i) for i in range(23, 150)]
    )
    model = fit_toxicity(
        docs_df, table(spark, [(i, int(i < 23)) for i in range(150)], LABELS_SCHEMA)
    )
    assert model.probability("a zeppelin") == 0 < model.probability("a grobnik")


def test_does_not_learn_benign_words_from_duplicate_toxic_documents(spark):
    docs_df = create_documents(
        spark,
        [f"{generate_text(0)} zeppelin idiot"] * 30
        + [generate_text(i) for i in range(1, 61)],
    )
    model = fit_toxicity(
        docs_df, table(spark, [(i, int(i < 30)) for i in range(90)], LABELS_SCHEMA)
    )
    assert model.probability("a zeppelin") == 0


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark, "you stupid idiot")
    model = fit_toxicity(
        docs_df, table(spark, [(1, 0), (2, None), (None, 1)], LABELS_SCHEMA)
    )
    rows = score_toxicity(docs_df, model).collect()
    assert sorted(row.predicted for row in rows) == [0] * 6 + [1] * 3
    assert all((row.score > 0) == ("idiot" in (row.text or "")) for row in rows)
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and len(rows := filtered_df.collect()) == 6
        and preserves_conflicting_columns(rows)
    )
    noisy_label_model = fit_toxicity(
        docs_df, table(spark, [(1, 1), (2, 0), (4, 0), (4, 0)], LABELS_SCHEMA)
    )
    assert 0 <= noisy_label_model.probability("idiot") <= 1
    empty_df = create_documents(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, table(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
