"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from tastegrid.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tastegrid.session import BROADCAST_BYTES_KEY
from tests.helpers import LARGE_DATA_CONF, session_settings
from tests.llm.corpus import (
    create_documents,
    preserves_conflicting_columns,
    create_edge_case_documents,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4} to work. How much farther than {5} does {6} walk each time?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 3, 5, "miles", "Tom", "Ann")
PASSAGE_WORDS = generate_text(50, 40).split()
SHORT_ITEMS = ["which river runs through old vienna", "12 + 7 * 3 - 9 / 4 = 30.75"]
BENCHMARK = list(
    enumerate([ORIGINAL_QUESTION, " ".join(PASSAGE_WORDS), *SHORT_ITEMS], 1)
)


def wrap_in_filler_text(passage):
    return f"{generate_text(1)} {passage}\n{generate_text(2)}"


@pytest.mark.parametrize("settings", [{}, {BROADCAST_BYTES_KEY: 2048}, LARGE_DATA_CONF])
def test_detects_contamination_without_false_positives(spark, settings):
    cases = [
        (ORIGINAL_QUESTION, (1, 23, 0)),
        (ORIGINAL_QUESTION.upper(), (1, 23, 0)),
        (ORIGINAL_QUESTION.lower().replace(" ", " ,\n"), (1, 23, 0)),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "Tom", "1,200.5", "seven", "km", "Zoë", "Tom"
            ),
            (1, 23, 8),
        ),
        (QUESTION_TEMPLATE.format("Bob", "Eve", 2, 9, "km", "Joe", "Max"), None),
        (QUESTION_TEMPLATE.format("Bob", "Bob", 2, 2, "km", "Bob", "Bob"), None),
        (
            QUESTION_TEMPLATE.format(
                "nobody", "someone", "far", "fast", "away", "we", "he"
            ),
            None,
        ),
        (" ".join(PASSAGE_WORDS[10:23]), (2, 13, 0)),
        (" ".join(PASSAGE_WORDS[10:22]), None),
        (" ".join([*PASSAGE_WORDS[:20], "inserted", *PASSAGE_WORDS[20:]]), (2, 40, 0)),
        ("Which river runs through old vienna?", (3, 6, 0)),
        ("12+7*3-9/4=30.75", (4, 6, 0)),
        ("1 2 3 4 5 6 7 8 9 10 11 12 13 14", None),
    ]
    with session_settings(spark, settings):
        docs = create_documents(spark, [wrap_in_filler_text(text) for text, _ in cases])
        matches = find_contamination(
            docs, table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
    actual = sorted(
        (row.doc_id, (row.item_id, row.matched, row.changed_slots)) for row in matches
    )
    assert actual == [
        (doc_id, expected) for doc_id, (_, expected) in enumerate(cases) if expected
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_short_items_match_only_a_whole_line_or_document(spark, settings):
    items = [(1, "Capital of Peru?"), (2, "7 * 6"), (3, "?!")]
    texts = [
        "capital of\nPERU",
        f"{generate_text(1)}\r\nCapital of Peru?\n\n7*6\ncapital of peru",
    ]
    texts += [
        "Capital of Chile?",
        "7 * 8",
        "we flew to the capital of Peru in May",
        "",
        None,
    ]
    with session_settings(spark, settings):
        matches = find_contamination(
            create_documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA)
        ).collect()
    assert sorted(map(tuple, matches)) == [
        (0, 1, 3, 1, 0),
        (1, 1, 3, 1, 0),
        (1, 2, 2, 1, 0),
    ]


def test_matches_item_with_substituted_name_and_pronouns(spark):
    template = "{0} has {1} apples. {2} gives {3} sister {4}, and {3} aunt gives {5} a pear. How many can {2} eat?"
    items = table(
        spark, [(1, template.format("Tom", 9, "he", "his", 2, "him"))], BENCHMARK_SCHEMA
    )
    docs = create_documents(
        spark, [wrap_in_filler_text(template.format("Eve", 7, "she", "her", 3, "her"))]
    )
    assert [
        (row.coverage, row.changed_slots)
        for row in find_contamination(docs, items).collect()
    ] == [(1, 8)]


def test_matches_item_in_text_without_spaces(spark):
    question = "小明有{}个苹果他给了妹妹{}个请问他还剩下几个苹果"
    docs = create_documents(
        spark,
        [
            f"今天的作业是{question.format(12, 5)}明天交",
            "今天的作业是写一篇关于苹果的文章",
        ],
    )
    matches = find_contamination(
        docs, table(spark, [(1, question.format(9, 2))], BENCHMARK_SCHEMA)
    ).collect()
    assert [(row.doc_id, row.coverage, row.changed_slots) for row in matches] == [
        (0, 1, 2)
    ]


def test_handles_edge_cases(spark):
    docs = create_edge_case_documents(spark, ORIGINAL_QUESTION)
    items = table(
        spark,
        [
            (7, ORIGINAL_QUESTION),
            (7, ORIGINAL_QUESTION),
            (8, ORIGINAL_QUESTION),
            (None, generate_text(77)),
            (9, None),
            (10, "ba"),
        ],
        BENCHMARK_SCHEMA,
    )
    rows = flag_contaminated(docs, items).collect()
    assert len(rows) == 9 and preserves_conflicting_columns(rows)
    for row in rows:
        expected = (
            (True, 2, 7, 1)
            if ORIGINAL_QUESTION in (row.text or "")
            else (False, 0, None, 0)
        )
        assert (row.contaminated, row.n_items, row.item_id, row.coverage) == expected
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and clean_docs.count() == 5
    assert drop_contaminated(docs, items.limit(0)).count() == 9
    assert flag_contaminated(create_documents(spark, []), items).collect() == []
