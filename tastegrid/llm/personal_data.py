"""Detect and redact personal data (PII) and the terms that disclose it.

Masking an address does not protect it if the surrounding words uniquely identify it. Following Sánchez and Batet,
"C-sanitized" (2016), a term t discloses a protected entity c when their pointwise mutual information (PMI) in the
corpus approaches the entity's information content:

    log(p(c, t) / (p(c) p(t))) >= disclosure * -log p(c)

Probabilities are relative document frequencies, and c and t co-occur when they appear anywhere in the same document.
In documents that mention c, a disclosing term is generalised to a prefix, or removed if the prefix also discloses c.
By default, documents without a protected entity are left unchanged.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    forall,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tastegrid.errors import InputError
from tastegrid.llm.expressions import (
    TERM_PATTERN,
    binary_search_floor,
    let,
    extract_terms,
    clean_text_column,
)
from tastegrid.llm.frames import join_lookup, unique_column_name
from tastegrid.llm.spans import (
    between,
    find_spans,
    filter_spans_by_kind,
    drop_nested_spans,
    replace_spans,
)
from tastegrid.operators.skew import salted_join
from tastegrid.sources.workspace import Sized, materialize_and_measure

GENERALISED, REMOVED = "generalised", "removed"
ROUNDING_TOLERANCE = 1e-9

TERM_CHAR_PATTERN = TERM_PATTERN.removesuffix("+")
ENTITY_MARKER = "￼"
CAPITALISED_PATTERN = rf"(?<!{TERM_CHAR_PATTERN})[\p{{Ll}}\p{{M}}]*+[\p{{Lu}}\p{{Lt}}]{TERM_CHAR_PATTERN}*+"
# Matches the first word of a sentence with no entity, unless it ends a heading or precedes another capitalised word.
# The full stop after an initial or a short title, as in "Dr.", is not a sentence boundary.
SENTENCE_START_PATTERN = (
    r"(?:\A|[.!?](?<!\b\p{Lu}\p{Ll}{0,3}\.)\s)\s*+\p{Lu}[\p{Ll}\p{M}]*+"
    rf"(?=[.!?]|,?\x20\p{{Ll}})(?![^.!?{ENTITY_MARKER}]*+{ENTITY_MARKER})"
)


@dataclass(frozen=True)
class Detector:
    """Detects one entity type using a Java regex (``pattern``), required substring (``mark``) and optional validator."""

    kind: str
    pattern: str
    mark: str = ""
    accept: Callable[[Column], Column] | None = None

    @classmethod
    def of_phrases(cls, kind: str, phrases: Iterable[str]) -> "Detector":
        """Build a case-insensitive, whole-word, longest-match detector for names or concepts such as diagnoses."""
        patterns = {
            r"\s++".join(map(re.escape, phrase.lower().split())) for phrase in phrases
        } - {""}
        if not patterns:
            raise InputError(f"the detector {kind} needs at least one phrase")
        longest_first = sorted(patterns, key=lambda pattern: (-len(pattern), pattern))
        return cls(
            kind,
            f"(?iu)(?<!{TERM_CHAR_PATTERN})(?:{'|'.join(longest_first)})(?!{TERM_CHAR_PATTERN})",
        )


@dataclass(frozen=True)
class DisclosureSettings:
    """Thresholds for deciding whether a term discloses an entity.

    The PMI must reach ``disclosure`` times the entity's information content. Rare words can do so by chance, so the
    term must also look like a name in a text containing the entity, or co-occur with it in ``min_texts`` distinct
    texts. A term looks like a name if its capitalisation is not explained by the start of a sentence, or if it starts
    a sentence containing an entity. Generalisation keeps the first ``kept_letters`` characters of a term. If
    ``everywhere`` is set, the term is also masked in documents that do not mention the entity.
    """

    disclosure: float = 0.95
    min_texts: int = 2
    kept_letters: int = 2
    everywhere: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.disclosure <= 1 or min(self.min_texts, self.kept_letters) < 1:
            raise InputError(
                "disclosure must lie in (0, 1], and min_texts and kept_letters be at least 1"
            )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear-time and prevent
# stack overflows on long character runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        _is_ipv4_address,
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
)


def find_personal_data(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    detectors: Sequence[Detector] = DETECTORS,
    output_col: str = "spans",
) -> DataFrame:
    """Add the span array ``output_col``: entities by detector and start, then generalised terms, then removed terms.

    Entities of different kinds may overlap; terms inside an entity are omitted. Null or empty texts have no spans.
    Ids are ignored, so identical texts get identical spans. Duplicates count towards the probabilities but not
    towards ``min_texts``.
    """
    disclosing_col = unique_column_name(docs, "revealing")
    disclosing_terms = _find_disclosing_terms(
        docs.select(clean_text_column().alias("text")), settings, detectors
    )
    joined_df = join_lookup(
        docs, md5(clean_text_column()), disclosing_terms, disclosing_col
    )

    def add_term_spans(text: Column, entities: Column) -> Column:
        outer_spans = drop_nested_spans(
            concat(
                entities, _find_term_spans(text, joined_df[disclosing_col], settings)
            )
        )
        combined_spans = let(
            outer_spans,
            lambda spans: concat(
                entities,
                filter_spans_by_kind(spans, GENERALISED),
                filter_spans_by_kind(spans, REMOVED),
            ),
        )
        return when(joined_df[disclosing_col].isNull(), entities).otherwise(
            combined_spans
        )

    spans = let(
        clean_text_column(),
        lambda text: let(
            _detect_entities(text, detectors),
            lambda entities: add_term_spans(text, entities),
        ),
    )
    return joined_df.withColumn(output_col, spans).drop(disclosing_col)


def redact_personal_data(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace each entity in ``text`` with a placeholder for its kind, such as ``[EMAIL]``, and mask disclosing terms.

    Generalised terms look like ``Jo*`` and removed terms become ``[REMOVED]``. Null texts stay null.
    """
    spans_col = unique_column_name(docs, "spans")
    annotated_df = find_personal_data(docs, settings, detectors, spans_col)
    redacted_text = when(
        size(spans_col) > 0, replace_spans(clean_text_column(), col(spans_col))
    ).otherwise(col("text"))
    return annotated_df.withColumn("text", redacted_text).drop(spans_col)


def _detect_entities(text: Column, detectors: Sequence[Detector]) -> Column:
    prefiltered_texts = (
        when(text.contains(detector.mark), text).otherwise("") for detector in detectors
    )
    return concat(
        *(
            find_spans(candidate, detector.pattern, detector.kind, detector.accept)
            for candidate, detector in zip(prefiltered_texts, detectors)
        )
    )


def _find_texts_with_entities(
    texts: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return each distinct ``text`` containing an entity, with its ``digest``, ``copies``, ``entities`` and ``names``."""

    def build_entity_key(span: Column) -> Column:
        return concat_ws(
            ":", span["kind"], lower(regexp_replace(span["value"], r"[\s()-]", ""))
        )

    entity_spans = _detect_entities(col("text"), detectors)
    distinct_texts = (
        texts.filter(size(entity_spans) > 0)
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    annotated_df = distinct_texts.withColumns(
        {"digest": md5("text"), "spans": drop_nested_spans(entity_spans)}
    )
    entities = array_distinct(transform("spans", build_entity_key))
    names = _extract_name_terms(col("text"), col("spans"))
    return annotated_df.withColumns({"entities": entities, "names": names}).drop(
        "spans"
    )


def _extract_name_terms(text: Column, entities: Column) -> Column:
    """Return the name-like terms outside ``entities``, lowercased."""
    stripped_text = regexp_replace(
        array_join(between(text, entities), ENTITY_MARKER), SENTENCE_START_PATTERN, " "
    )
    return transform(
        regexp_extract_all(stripped_text, lit(CAPITALISED_PATTERN), 0),
        lambda name: lower(name),
    )


def _explode_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return one row per text ``digest`` and ``entity``, with the entity's document frequency in ``with_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only the smallest is kept as a
    representative. This avoids a cross product of addresses and names in texts such as contact directories.
    """
    mentions = entity_texts.select(
        "digest", "copies", explode("entities").alias("entity")
    )
    text_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2))
    )
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), text_set_hash.alias("text_set")
    )
    representatives = entity_counts.groupBy("text_set", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return salted_join(
        mentions.drop("copies"),
        materialize_and_measure(representatives.select("entity", "with_entity")),
        ["entity"],
    )


def _build_candidate_terms(
    texts: DataFrame, entity_texts: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return one row per text in ``entity_texts`` and ``term``, including generalised terms.

    ``with_term`` is the term's document frequency in the corpus, and ``named`` is true if it is name-like in this text.
    """
    term_forms = _expand_term_forms(extract_terms(col("text")), settings)
    name_forms = _expand_term_forms(col("names"), settings)

    def explode_terms(terms: Column, is_name: bool) -> DataFrame:
        return entity_texts.select(
            "digest",
            "copies",
            explode(terms).alias("term"),
            lit(is_name).alias("named"),
        )

    candidates = explode_terms(name_forms, True).unionByName(
        explode_terms(array_except(term_forms, name_forms), False)
    )
    distinct_terms = materialize_and_measure(candidates.select("term").distinct())
    occurrences = texts.select(explode(term_forms).alias("term"))
    if distinct_terms.fits_broadcast:
        occurrences = occurrences.join(distinct_terms.lookup, "term", "left_semi")
    return salted_join(
        candidates,
        materialize_and_measure(
            occurrences.groupBy("term").agg(count("*").alias("with_term"))
        ),
        ["term"],
    )


def _is_disclosing(
    cooccurrences: Column, num_docs: int, settings: DisclosureSettings
) -> Column:
    """Check whether a term discloses an entity, given their co-occurrence count among ``num_docs`` documents."""
    information_content = log(lit(num_docs) / col("with_entity"))
    pmi = log(cooccurrences / col("with_term")) + information_content
    return (information_content > 0) & (
        pmi >= settings.disclosure * information_content - ROUNDING_TOLERANCE
    )


def _find_disclosing_terms(
    texts: DataFrame, settings: DisclosureSettings, detectors: Sequence[Detector]
) -> Sized:
    """Return the terms and generalised terms to mask for each text ``digest``, as a sorted, space-separated string."""
    entity_texts = materialize_and_measure(_find_texts_with_entities(texts, detectors))
    if not entity_texts.rows:
        return Sized(
            entity_texts.frame.selectExpr("digest", "'' as terms").limit(0), 0, 0
        )
    num_docs = texts.count()
    mentions = materialize_and_measure(_explode_mentions(entity_texts.frame))
    candidates = _build_candidate_terms(texts, entity_texts.frame, settings)
    # Prune terms that are too frequent to disclose the entity even if they appeared in all of its documents.
    pairs = candidates.join(mentions.lookup, "digest").filter(
        _is_disclosing(col("with_entity"), num_docs, settings)
    )
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.sum("copies").alias("both"),
        (bool_or("named") | (count("*") >= settings.min_texts)).alias("linked"),
    )
    disclosing_pairs = pair_counts.filter(
        col("linked") & _is_disclosing(col("both"), num_docs, settings)
    )
    if settings.everywhere:
        exploded_term = explode(
            _expand_term_forms(extract_terms(col("text")), settings)
        ).alias("term")
        occurrences = texts.withColumn("digest", md5("text")).select(
            "digest", exploded_term
        )
        terms_to_mask = occurrences.join(
            materialize_and_measure(disclosing_pairs.select("term").distinct()).lookup,
            "term",
            "left_semi",
        )
    else:
        terms_to_mask = salted_join(
            pairs,
            materialize_and_measure(disclosing_pairs.select("entity", "term")),
            ["entity", "term"],
            "left_semi",
        )
    return materialize_and_measure(
        terms_to_mask.groupBy("digest").agg(
            expr("array_join(sort_array(collect_set(term)), ' ') as terms")
        )
    )


def _find_term_spans(
    text: Column, disclosing_terms: Column, settings: DisclosureSettings
) -> Column:
    def build_spans(sorted_terms: Column) -> Column:
        def should_mask(term: Column) -> Column:
            return let(
                lower(term),
                lambda lowered: sorted_terms[binary_search_floor(sorted_terms, lowered)]
                == lowered,
            )

        def mask_span(span: Column) -> Column:
            generalised_term = _generalise_term(span["value"], settings)
            should_remove = should_mask(generalised_term) | (
                length(span["value"]) <= settings.kept_letters
            )
            generalised_span = span.withField("kind", lit(GENERALISED)).withField(
                "replacement", generalised_term
            )
            return when(should_remove, span).otherwise(generalised_span)

        return transform(
            find_spans(text, TERM_PATTERN, REMOVED, should_mask), mask_span
        )

    return let(split(disclosing_terms["terms"], " "), build_spans)


def _expand_term_forms(terms: Column, settings: DisclosureSettings) -> Column:
    """Return the distinct terms and their generalised forms, which go through the same disclosure check."""
    return let(
        array_distinct(terms),
        lambda distinct_terms: concat(
            distinct_terms,
            array_distinct(
                transform(distinct_terms, lambda term: _generalise_term(term, settings))
            ),
        ),
    )


def _generalise_term(term: Column, settings: DisclosureSettings) -> Column:
    return concat(substring(term, 1, settings.kept_letters), lit("*"))
