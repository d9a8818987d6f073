"""Detect keys, tokens and passwords using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. Postings are bitmaps over blocks of 64 documents, so queries
are evaluated with bitwise AND and OR, and each regex then runs only on its candidate documents. Rules with no required
trigrams fall back to a full scan.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_sort,
    coalesce,
    col,
    expr,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tastegrid.errors import InputError
from tastegrid.llm.expressions import let, clean_text_column
from tastegrid.llm.frames import join_lookup, unique_column_name
from tastegrid.llm.spans import find_spans, replace_spans
from tastegrid.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tastegrid.sources.workspace import materialize_and_measure


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret with a Java regex. Capture ``group`` must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: Column) -> Column:
        def meets_min_length(value: Column) -> Column:
            captured = (
                regexp_extract(value, self.pattern, self.group) if self.group else value
            )
            return length(captured) >= self.min_length

        return find_spans(text, self.pattern, self.kind, meets_min_length)


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/=-]{20,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build an inverted index of the lowercased texts, with one ``documents`` bitmap per ``trigram`` and ``block``.

    By default all ASCII trigrams are indexed, so the result can be persisted and reused with any rule. If ``trigrams``
    is given, only those are indexed.
    """
    encoded_df = docs.select(
        _document_number(docs).alias("number"),
        lower(clean_text_column()).cast("binary").alias("raw"),
    )
    offsets_df = encoded_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(raw) - 2, 1))) as start"
    )
    trigrams_df = offsets_df.selectExpr(
        "number", "string(substring(raw, start, 3)) as trigram"
    )
    should_index = (
        trigrams_df.trigram.rlike(r"\A\p{ASCII}{3}\z")
        if trigrams is None
        else trigrams_df.trigram.isin(*sorted(trigrams))
    )
    blocks = trigrams_df.filter(should_index).groupBy(
        "trigram", expr("shiftright(number, 6) as block")
    )
    return blocks.agg(expr("bit_or(shiftleft(1L, int(number & 63))) as documents"))


def find_candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the indices of the ``rules`` whose query each document ``number`` matches, skipping match-all queries."""
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    rule_postings = index.filter(
        col("trigram").isin(*sorted(_collect_rule_trigrams(rules)))
    )
    blocks = rule_postings.groupBy("block").agg(
        expr("map_from_entries(collect_list((trigram, documents))) as postings")
    )
    match_bitmaps = array(
        *(
            _evaluate_query(queries[i]) if i in queries else lit(0).cast("long")
            for i in range(len(rules))
        )
    )
    block_matches = blocks.select("block", match_bitmaps.alias("answers"))
    set_bits_expr = "explode(filter(sequence(0, 63), bit -> exists(answers, mask -> getbit(mask, bit) = 1))) as bit"
    return block_matches.selectExpr("*", set_bits_expr).selectExpr(
        "shiftleft(block, 6) + bit as number",
        "filter(sequence(0, size(answers) - 1), at -> getbit(answers[at], bit) = 1) as rules",
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    output_col: str = "spans",
) -> DataFrame:
    """Add the span array ``output_col``: each rule's leftmost non-overlapping matches, by start and then rule order.

    ``index`` is a persisted ``build_index`` result for the same documents; if omitted, the rules' trigrams are indexed
    first. Null or empty texts have no spans. Rows with duplicate or null ids can share postings, but each row is
    verified individually.
    """
    if not rules:
        raise InputError("a secret scan needs at least one rule")
    postings = (
        build_index(docs, _collect_rule_trigrams(rules)) if index is None else index
    )
    candidate_col = unique_column_name(docs, "candidate")
    joined_df = join_lookup(
        docs,
        _document_number(docs),
        materialize_and_measure(find_candidates(postings, rules)),
        candidate_col,
    )

    def apply_rules(text: Column) -> Column:
        rule_spans = []
        for i, rule in enumerate(rules):
            needs_full_scan = build_trigram_query(rule.pattern) == MATCH_ALL
            rule_spans.append(
                when(
                    lit(needs_full_scan)
                    | array_contains(joined_df[candidate_col]["rules"], i),
                    rule.spans(text),
                )
            )
        spans = flatten(array_compact(array(*rule_spans)))
        return array_sort(spans, lambda left, right: left["start"] - right["start"])

    return joined_df.withColumn(output_col, let(clean_text_column(), apply_rules)).drop(
        candidate_col
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder for its kind, such as ``[ACCESS]``. Null texts stay null."""
    spans_col = unique_column_name(docs, "spans")
    redacted_text = when(
        size(spans_col) > 0, replace_spans(clean_text_column(), col(spans_col))
    ).otherwise(col("text"))
    return (
        find_secrets(docs, rules, index, spans_col)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def _evaluate_query(query: Query | str) -> Column:
    if isinstance(query, str):
        return coalesce(col("postings")[query], lit(0))
    return reduce(
        lambda acc, bitmap: (
            acc.bitwiseAND(bitmap) if query.needs_all else acc.bitwiseOR(bitmap)
        ),
        map(_evaluate_query, query.parts),
    )


def _collect_rule_trigrams(rules: Sequence[Rule]) -> set[str]:
    return set().union(*(build_trigram_query(rule.pattern).trigrams for rule in rules))


def _document_number(docs: DataFrame) -> Column:
    """Return each document's position in the postings. Integer ids are used as is, so consecutive ids share a block."""
    if isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
        return coalesce(col("doc_id").cast("long"), xxhash64(clean_text_column()))
    return xxhash64("doc_id")
