"""Extract the main text of web pages by wrapper induction.

Simple tree matching aligns each page with a reference page from its host's most common layout, assigning every text
block to a slot. Spark counts the texts in each slot across all pages. Slots with recurring text form the host's
template, and slots with varying text are its content. Markup is a second signal: blocks marked as menus, adverts or
comments are dropped as boilerplate even if they vary. For hosts with too few pages to compare, only markup is used.

Only outlines and digests are shuffled, and they are aggregated by slot, so a host may have any number of pages.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lower, regexp_extract
from xxhash import xxh64_hexdigest

from tastegrid.llm.batched import apply_row_udf
from tastegrid.llm.expressions import clean_text_column
from tastegrid.llm.frames import join_lookup, unique_column_name
from tastegrid.llm.html_tree import (
    Node,
    match_trees,
    pack,
    parse_html,
    iter_text_slots,
    unpack,
)
from tastegrid.sources.workspace import materialize, materialize_and_measure

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]*+)"
HOST_CACHE_SIZE = 256
BLOCKS_SCHEMA = "array<struct<slot: string, digest: long, chars: long, linked: long, furniture: boolean>>"


@dataclass(frozen=True)
class WrapperSettings:
    """Thresholds for template detection.

    A host needs at least ``min_pages`` distinct pages. A slot belongs to the template if at least ``recurring_share``
    of its text is link text or also appears on another page. Article paragraphs and headings are exempt from this
    rule: their text belongs to the template only if it appears on at least ``constant_share`` of the pages. Slots whose
    text count is below ``rare_share`` of the page count are treated as content.
    """

    min_pages: int = 3
    recurring_share: float = 0.8
    constant_share: float = 0.9
    rare_share: float = 0.05


def induce_wrappers(
    pages: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Return one row per host with enough pages: its distinct ``pages`` count, ``model`` tree and JSON ``template``.

    All pages are used, deduplicated by their text excluding marked boilerplate. The result can be stored and reused
    for later pages from the same hosts.
    """
    fingerprint = apply_row_udf(
        _parse_and_fingerprint,
        "struct<content: string, layout: string, tree: binary>",
        clean_text_column("html"),
    )
    parsed_pages = pages.filter(_extract_host() != "").select(
        _extract_host().alias("host"), fingerprint.alias("page")
    )
    distinct_pages = parsed_pages.groupBy("host", "page.content").agg(
        F.min("page").alias("page")
    )
    distinct_pages = materialize(
        distinct_pages.select("host", "page.layout", "page.tree")
    )
    layouts = distinct_pages.groupBy("host", "layout").agg(
        count("*").alias("pages"), F.min("tree").alias("tree")
    )
    models = layouts.groupBy("host").agg(
        F.sum("pages").alias("pages"), expr("max((pages, tree)).tree as model")
    )
    models = materialize_and_measure(models.filter(col("pages") >= settings.min_pages))

    aligned = apply_row_udf(
        partial(_align_blocks, _HostCache(unpack)), BLOCKS_SCHEMA, "tree", "model"
    )
    blocks = distinct_pages.join(models.lookup, "host").select(
        "host", "pages", inline(aligned)
    )
    agg_exprs = (
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
        F.max("furniture").alias("furniture"),
    )
    text_stats = blocks.groupBy("host", "pages", "slot", "digest").agg(
        count("*").alias("times"), *agg_exprs
    )
    slot_stats = text_stats.groupBy("host", "pages", "slot").agg(
        expr("sum(times) as texts"),
        expr(
            f"sum(if(times > 1, chars, linked)) >= {settings.recurring_share} * sum(chars) as recurs"
        ),
        expr("sum(if(times > 1 or furniture, 0, chars - linked)) as own_chars"),
        expr(
            f"sort_array(collect_list(if(times >= {settings.constant_share} * pages, digest, null))) as constants"
        ),
    )
    frequent_slots = slot_stats.filter(
        f"texts >= {settings.rare_share} * pages"
    ).groupBy("host")
    templates = frequent_slots.agg(
        expr(
            "to_json(sort_array(collect_list((slot, recurs, own_chars, constants)))) as template"
        )
    )
    return models.frame.join(templates, "host")


def extract_text(
    pages: DataFrame, wrappers: DataFrame | None = None, trust_markup: bool = True
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, in document order, one per line.

    ``wrappers`` is the output of ``induce_wrappers`` and is induced from ``pages`` by default. Null or empty HTML
    yields an empty string. If ``url`` is null or has no host with a wrapper, extraction relies on markup alone. If
    ``trust_markup`` is false, only wrappers are used to remove boilerplate.
    """
    wrapper_cache = _HostCache(_Wrapper)

    def extract_main_text(html: str, model: bytes | None, template: str | None) -> str:
        return wrapper_cache[model, template].extract(html, trust_markup)

    wrapper_col = unique_column_name(pages, "wrapper")
    joined = join_lookup(
        pages,
        _extract_host(),
        materialize_and_measure(
            induce_wrappers(pages) if wrappers is None else wrappers
        ),
        wrapper_col,
    )
    text = apply_row_udf(
        extract_main_text,
        "string",
        clean_text_column("html"),
        joined[wrapper_col]["model"],
        joined[wrapper_col]["template"],
    )
    return joined.withColumn("text", text).drop(wrapper_col)


class _HostCache(dict):
    """A bounded FIFO cache of ``load`` results, keyed by each host's serialised values."""

    def __init__(self, load: Callable):
        self.load = load

    def __missing__(self, key: tuple):
        if len(self) >= HOST_CACHE_SIZE:
            del self[next(iter(self))]
        self[key] = self.load(*key)
        return self[key]


class _Wrapper:
    """A host's reference tree, plus the slots and constant texts that make up its template."""

    def __init__(self, model: bytes | None = None, template: str | None = None):
        self.model = unpack(model) if model else Node("body")
        self.fixed_slots, self.constants = set(), set()
        frequent_slots = json.loads(template or "[]")
        main_slot = max(
            frequent_slots, key=lambda slot: slot["own_chars"], default=None
        )
        # If even the slot with the most unique text recurs, the pages duplicate one article and reveal no template.
        if main_slot and main_slot["own_chars"] and not main_slot["recurs"]:
            article_prefix = main_slot["slot"].partition("|")[0] + "|"
            non_article_slots = (
                slot
                for slot in frequent_slots
                if not slot["slot"].startswith(article_prefix)
            )
            self.fixed_slots = {
                slot["slot"] for slot in non_article_slots if slot["recurs"]
            }
            self.constants = {
                (slot["slot"], digest)
                for slot in frequent_slots
                for digest in slot["constants"]
            }

    def extract(self, html: str, trust_markup: bool) -> str:
        tree = parse_html(html)
        return "\n".join(
            block.text
            for slot, is_boilerplate, block in iter_text_slots(
                tree, match_trees(tree, self.model)[1]
            )
            if not (
                slot in self.fixed_slots
                or (slot, block.digest) in self.constants
                or (is_boilerplate and trust_markup)
            )
        )


def _parse_and_fingerprint(html: str) -> tuple[str, str, bytes]:
    tree = parse_html(html)
    content = "\n".join(node.text for node in tree.walk() if node.text)
    return (
        xxh64_hexdigest(content.encode()),
        xxh64_hexdigest(tree.outline().encode()),
        pack(tree),
    )


def _align_blocks(models: _HostCache, packed: bytes, model: bytes) -> list[tuple]:
    tree = unpack(packed)
    aligned = iter_text_slots(tree, match_trees(tree, models[model,])[1])
    distinct_blocks = {
        (slot, block.digest): (block.chars, block.linked, is_boilerplate)
        for slot, is_boilerplate, block in aligned
    }
    return [(*key, *stats) for key, stats in distinct_blocks.items()]


def _extract_host() -> Column:
    return lower(regexp_extract(clean_text_column("url"), HOST_PATTERN, 1))
