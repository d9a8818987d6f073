"""All credentials in this module are fake test data."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm.secret_scan import (
    RULES,
    Rule,
    build_index,
    find_candidates,
    find_secrets,
    redact_secrets,
)
from tastegrid.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tests.helpers import LARGE_DATA_CONF, session_settings
from tests.llm.corpus import (
    by_id,
    create_documents,
    preserves_conflicting_columns,
    create_edge_case_documents,
    generate_text,
)

ATOMS = st.sampled_from(
    ["a", "bc", "Abc", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)", "é"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "(?:{}|{})", "(?:{})?{}", "({})+{}", "(?:{}){{2}}{}", "{}(?:{})*"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(part, text) for part in query.parts
    )


def plain_spans(text):
    spans = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_builds_trigram_queries_from_regex_patterns():
    assert build_trigram_query(r"AKIA[A-Z0-9]+") == Query(True, ("aki", "kia"))
    assert build_trigram_query(r"(abcd|xyz)\d") == Query(
        False, (Query(True, ("abc", "bcd")), Query(True, ("xyz",)))
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert all(
        build_trigram_query(pattern) == MATCH_ALL
        for pattern in ("abc|x", "(abc)*", r"\p{L}abc", "[a-z&&[^b]]cd")
    )


@given(PATTERNS, st.lists(st.text("abcAé ", max_size=9), min_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(satisfies(query, text) for text in texts if re.search(pattern, text))


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_indexed_scan_matches_full_scan(spark, settings):
    fragments = ["PassWord", "api_key", "token=", " : ", "'", "=", "s3cr3t"]
    fragments += ["AKIA", "A1B2C3", "0123456789abcdef", " ", "😀"]
    fragments += [
        " ghp_" + "x" * 36,
        "ftp://me:pw@host",
        "Bearer ",
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n",
        " xoxb-",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(500)]
    with session_settings(spark, settings):
        spans_per_doc = by_id(find_secrets(create_documents(spark, texts)), "spans")
    assert [
        [(span.kind, span.start, span.end) for span in spans] for spans in spans_per_doc
    ] == [*map(plain_spans, texts)]


def test_existing_index_supports_new_rules(spark):
    texts = [generate_text(i) for i in range(200)]
    texts[63], texts[64], texts[130] = "acme-1234", "ACME-x", "acm cme"
    docs_df = create_documents(spark, texts)
    rules = [Rule("acme", r"acme-\d{4}")]
    index = build_index(docs_df)
    assert sorted(row.number for row in find_candidates(index, rules).collect()) == [
        63,
        64,
    ]
    assert by_id(redact_secrets(docs_df, rules, index), "text") == [
        *texts[:63],
        "[ACME]",
        *texts[64:],
    ]
    assert (
        by_id(redact_secrets(docs_df, [Rule("pin", r"\d{4}")]), "text")[63]
        == "acme-[PIN]"
    )


def test_handles_edge_case_rows(spark):
    secret = "token = " + "ab12" * 8
    docs_df = create_edge_case_documents(spark, f"é {secret}")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns and preserves_conflicting_columns(
        rows := redacted_df.collect()
    )
    expected = [
        row.text and row.text.replace(secret, "[ASSIGN]") for row in docs_df.collect()
    ]
    assert sorted((row.text for row in rows), key=str) == sorted(expected, key=str)
    assert find_secrets(create_documents(spark, [])).collect() == []
