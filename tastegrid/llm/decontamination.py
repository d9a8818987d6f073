"""Detects benchmark items in documents, even when their numbers, names and units have been substituted.

Both sides are converted to templates that replace such tokens with typed placeholders (slots), and sliding windows of
the templates are joined by hash. The windows a document shares with an item at one offset form an alignment, which
counts only if its slots are consistent: values that repeat in the item repeat in the document, and distinct values stay
distinct. Pronouns change with names, so they are placeholders too, but unchecked: "his" and "him" both become "her".

The benchmark windows are broadcast if their measured size allows. Otherwise a Bloom filter of their hashes is
broadcast, so that only the few candidate corpus windows are shuffled.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tastegrid.errors import InputError
from tastegrid.llm.expressions import let, clean_text_column
from tastegrid.llm.frames import join_lookup, row_key, unique_column_name
from tastegrid.llm.sieve import prefilter_by_key
from tastegrid.sources.workspace import Sized, materialize_and_measure

NUMBER, NAME, UNIT, PRONOUN = 1, 2, 3, 4
# English pronouns, number words, measurement and currency units, and words capitalised only at the start of a sentence.
PRONOUNS = "he she him her his hers himself herself".split()
NUMBER_WORDS = """
    two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
    nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km inch inches ft foot feet yard yards mile miles meter meters metre metres centimeters centimetres
    kilometer kilometers kilometre kilometres mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds
    ton tons ml liter liters litre litres gallon gallons cup cups seconds minute minutes hour hours day days week weeks
    month months year years mph kph degrees percent % cent cents dollar dollars euro euros yen $ € £ ¥
""".split()
SENTENCE_STARTERS = """
    the an this that these those there it he she they we you his her their its if when what which who why how where
    in on at to for of from by with as and or but so then after before each every all is are was were do does did can
    find calculate compute solve given let suppose
""".split()

NAME_MARKER = "\x01"
CAPITALISED_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{M}}])(?!(?i:{'|'.join(SENTENCE_STARTERS + NUMBER_WORDS)})(?!\p{{L}}))"
# Kana and Chinese characters are written without spaces, so each character is a separate token.
CJK_RANGE = r"\u3040-\u9fff"
TOKEN_PATTERN = rf"{NAME_MARKER}?[\p{{L}}\p{{M}}&&[^{CJK_RANGE}]]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥{CJK_RANGE}]"
# A window with fewer non-placeholder words than this is too generic as a template, so its values must match exactly.
MIN_WORDS = 3


@dataclass(frozen=True)
class ContaminationSettings:
    """A document matches an item if windows of ``window`` tokens cover ``min_matched`` item tokens, or all of them.

    An item shorter than a window is treated as one window. Below ``shortest_item`` tokens it is indistinguishable from
    running text and must equal a whole line or document, including slot values. ``min_consistency`` is the minimum
    fraction of an alignment's slots that must be conflict-free.
    """

    window: int = 8
    min_matched: int = 13
    shortest_item: int = 5
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window:
            raise InputError("shortest_item must be from 1 to window")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per distinct document and matching benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``matched`` (token count), ``coverage`` (fraction of the item matched) and
    ``changed_slots`` (number of substituted values). Matching ignores punctuation, whitespace and conversion of a
    passage to lower or upper case. Null or empty text on either side never matches.
    """
    return _match_benchmark(docs, benchmark, settings).drop("row")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add ``contaminated`` and ``n_items``, and the ``item_id``, ``coverage`` and ``changed_slots`` of the best match.

    The best match has the highest coverage, with ties broken by smallest id. Clean rows get a null item and zeros.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("gap"), "item_id", "coverage", "changed_slots")
    ).alias("best")
    match_stats = (
        _match_benchmark(docs, benchmark, settings)
        .groupBy("row")
        .agg(count("*").alias("n_items"), best_match)
    )
    match_col = unique_column_name(docs, "leak")
    joined = join_lookup(
        docs,
        row_key(),
        materialize_and_measure(match_stats.select("row", "n_items", "best.*")),
        match_col,
    )
    match = joined[match_col]
    metrics = {
        field: coalesce(match[field], lit(0))
        for field in ("n_items", "coverage", "changed_slots")
    }
    return joined.withColumns(
        {"contaminated": match.isNotNull(), "item_id": match["item_id"], **metrics}
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    match_col = unique_column_name(docs, "leak")
    contaminated_keys = materialize_and_measure(
        _match_benchmark(docs, benchmark, settings).select("row").distinct()
    )
    return (
        join_lookup(docs, row_key(), contaminated_keys, match_col)
        .filter(col(match_col).isNull())
        .drop(match_col)
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    items = benchmark.select("item_id", clean_text_column().alias("text")).distinct()
    keyed_items = items.select(
        "item_id",
        xxhash64("text").alias("item"),
        _short_text_key(col("text"), settings),
    )
    short_items = materialize_and_measure(keyed_items.filter("wording is not null"))
    matches = _match_windows(docs, items, settings)
    return (
        matches.unionByName(_match_lines(docs, short_items, settings))
        if short_items.rows
        else matches
    )


def _match_lines(
    docs: DataFrame, short_items: Sized, settings: ContaminationSettings
) -> DataFrame:
    """Match ``short_items`` against whole lines and whole documents."""
    passages = array_distinct(
        array_append(split(clean_text_column(), r"\R"), clean_text_column())
    )
    lines = docs.withColumn("row", row_key()).select(
        "doc_id", "row", explode(passages).alias("line")
    )
    matches = lines.select(
        "doc_id", "row", _short_text_key(col("line"), settings)
    ).join(short_items.lookup, "wording")
    return matches.distinct().selectExpr(
        "doc_id",
        "row",
        "item_id",
        "bigint(size(wording)) as matched",
        "1d as coverage",
        "0L as changed_slots",
    )


def _short_text_key(text: Column, settings: ContaminationSettings) -> Column:
    """Build the ``wording`` join key: the tokens of a non-empty text too short for a window, otherwise null."""
    tokens_expr = _tokenise(lower(text))
    return let(
        tokens_expr,
        lambda tokens: when(
            size(tokens).between(1, settings.shortest_item - 1), tokens
        ),
    ).alias("wording")


def _match_windows(
    docs: DataFrame, items: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    index = materialize_and_measure(_index_item_windows(items, settings))
    widths = [
        width for (width,) in index.frame.select(size("expected")).distinct().collect()
    ] or [settings.window]
    tokenised = docs.select(
        "doc_id", row_key().alias("row"), _tokenise(clean_text_column()).alias("tokens")
    )
    windows = _explode_windows(
        tokenised.withColumn("width", explode(lit(widths))), widths
    )
    windows = windows.select("doc_id", "row", "start", "key", "values")
    matches = (
        windows if index.fits_broadcast else prefilter_by_key(windows, index, "key")
    ).join(index.lookup, "key")

    def align_token(expected: Column, offset: Column) -> Column:
        position = col("item_start") + offset
        return struct(
            position.alias("place"),
            expected.alias("expected"),
            col("values")[offset].alias("found"),
        )

    match_keys = ["doc_id", "row", "item_id", "item", "length"]
    token_pairs = matches.withColumn(
        "pair", explode(transform("expected", align_token))
    )
    alignments = token_pairs.groupBy(
        *match_keys, "form", expr("start - item_start")
    ).agg(collect_set("pair").alias("pairs"))
    with_slots = alignments.withColumn(
        "slots", F.filter("pairs", lambda pair: _slot_type(pair["expected"]) != PRONOUN)
    )
    consistent = with_slots.filter(
        _count_slot_conflicts(col("slots"))
        <= (1 - settings.min_consistency) * size("slots") + 1e-9
    )
    by_position = consistent.select(*match_keys, inline("pairs")).groupBy(
        *match_keys, "place"
    )
    by_match = by_position.agg(expr("every(expected != found) as changed")).groupBy(
        *match_keys
    )
    totals = by_match.agg(
        count("*").alias("matched"), count_if("changed").alias("changed_slots")
    )
    return totals.filter(
        f"matched >= least({settings.min_matched}, length)"
    ).selectExpr(
        "doc_id",
        "row",
        "item_id",
        "matched",
        "matched / length as coverage",
        "changed_slots",
    )


def _index_item_windows(items: DataFrame, settings: ContaminationSettings) -> DataFrame:
    """Index each item as written, and again without name placeholders to match case-normalised documents."""
    variants = array_distinct(array(_tokenise(col("text")), _tokenise(lower("text"))))
    tokenised = items.select(
        "item_id",
        xxhash64("text").alias("item"),
        posexplode(variants).alias("form", "tokens"),
    )
    eligible_items = tokenised.withColumn("length", size("tokens")).filter(
        col("length") >= settings.shortest_item
    )
    widths = list(range(settings.shortest_item, settings.window + 1))
    windows = _explode_windows(
        eligible_items.withColumn("width", least("length", lit(settings.window))),
        widths,
    )
    return windows.selectExpr(
        "key",
        "item_id",
        "item",
        "form",
        "length",
        "start as item_start",
        "values as expected",
    )


def _explode_windows(tokenised: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per window of ``width`` tokens, with its ``start``, template hash ``key`` and ``values``."""
    template = transform(
        "tokens", lambda token: coalesce(_slot_type(token), xxhash64(token))
    )
    starts = expr(
        "explode(if(size(template) >= width, sequence(0, size(template) - width), null))"
    )
    values = F.slice("tokens", col("start") + 1, col("width"))

    def hash_window(width: int) -> Column:
        codes = [col("template")[col("start") + offset] for offset in range(width)]
        slot_count = reduce(
            operator.add, (code.between(NUMBER, PRONOUN).cast("int") for code in codes)
        )
        return when(slot_count <= width - MIN_WORDS, xxhash64(*codes)).otherwise(
            xxhash64(values)
        )

    join_key = coalesce(
        *(when(col("width") == width, hash_window(width)) for width in widths), lit(0)
    )
    windows = tokenised.withColumn("template", template).withColumn("start", starts)
    return windows.withColumns({"key": join_key, "values": values})


def _tokenise(text: Column) -> Column:
    """Split text into lower-case words, numbers and unit symbols. Capitalised words get a ``NAME_MARKER`` prefix."""
    marked = lower(regexp_replace(text, CAPITALISED_PATTERN, NAME_MARKER))
    return regexp_extract_all(
        replace(marked, lit("ß"), lit("ss")), lit(TOKEN_PATTERN), 0
    )


def _slot_type(token: Column) -> Column:
    is_numeric = F.ascii(token).between(ord("0"), ord("9"))
    is_slot_word = token.isin(NUMBER_WORDS + UNITS + PRONOUNS)
    word_type = (
        when(token.isin(NUMBER_WORDS), NUMBER)
        .when(token.isin(PRONOUNS), PRONOUN)
        .otherwise(UNIT)
    )
    return (
        when(token.startswith(NAME_MARKER), NAME)
        .when(is_numeric, NUMBER)
        .when(is_slot_word, word_type)
        .cast("long")
    )


def _count_slot_conflicts(slots: Column) -> Column:
    """Return a lower bound on the number of substitutions to remove to make the value mapping one-to-one."""
    substitutions = array_distinct(
        transform(slots, lambda slot: concat_ws(" ", slot["expected"], slot["found"]))
    )
    return size(substitutions) - least(
        *(size(array_distinct(slots[side])) for side in ("expected", "found"))
    )
