"""FracMinHash sketches: a fingerprint retains every shingle hash below a fixed fraction of the hash range.

All documents are sampled with the same threshold, so a sketch grows with its text, the sketch of a union is the union
of the sketches, and the containment of a short text in a very long one can be estimated without bias. Fixed-size
sketches have none of these properties. See Irber et al., "Lightweight compositional analysis of metagenomes" (2022).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tastegrid.errors import InputError
from tastegrid.llm.expressions import let, safe_divide, clean_text_column, words
from tastegrid.llm.frames import join_lookup, unique_column_name
from tastegrid.operators.skew import salted_join
from tastegrid.sources.workspace import materialize_and_measure


@dataclass(frozen=True)
class SketchSettings:
    """Shingle size in words and sampling rate (1 in ``scale``). Only sketches with the same settings are comparable."""

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.scale < 1:
            raise InputError("shingle_words and scale must be at least 1")

    @property
    def largest_hash(self) -> int:
        return -(2**63) + 2**64 // self.scale - 1


def with_sketch(
    docs: DataFrame,
    settings: SketchSettings = SketchSettings(),
    text_col: str = "text",
    output_col: str = "sketch",
) -> DataFrame:
    """Add the struct ``output_col`` with the sorted, sampled shingle ``hashes`` and a ``digest`` of all the words.

    Text is lower-cased and split on whitespace. A text shorter than a shingle counts as one shingle; null or blank text
    has none. A short text may have no sampled hashes, but the digest still detects exact matches.
    """
    shingle_size = settings.shingle_words

    def build_sketch(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - shingle_size, lit(0)))
        shingles = transform(
            starts,
            lambda start: xxhash64(
                *(get(tokens, start + offset) for offset in range(shingle_size))
            ),
        )
        sampled = F.filter(
            shingles,
            lambda shingle: (shingle <= settings.largest_hash) & (size(tokens) > 0),
        )
        return struct(
            xxhash64(tokens).alias("digest"),
            sort_array(array_distinct(sampled)).alias("hashes"),
        )

    return docs.withColumn(
        output_col,
        let(
            transform(
                words(lower(clean_text_column(text_col))), lambda word: xxhash64(word)
            ),
            build_sketch,
        ),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches: 1 if the digests match, otherwise 0 if both have no hashes."""
    total_size = size(left["hashes"]) + size(right["hashes"])
    return _one_if_exact_match(
        left,
        right,
        let(
            _count_shared_hashes(left, right),
            lambda overlap: safe_divide(overlap, total_size - overlap),
        ),
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``: 1 if digests match, else 0 if it has no hashes."""
    return _one_if_exact_match(
        query,
        reference,
        safe_divide(_count_shared_hashes(query, reference), size(query["hashes"])),
    )


def format_sketch(sketch: Column) -> Column:
    """Format a sketch as its digest, a colon and its hashes in order, each as 16 lower-case hex digits."""

    def to_hex(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    return lower(
        concat_ws(
            ":",
            to_hex(sketch["digest"]),
            array_join(transform(sketch["hashes"], to_hex), ""),
        )
    )


def merge_sketches(sketched_docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge sketches by ``keys``, returning one row per distinct ``hash`` so that a group can be of any size."""
    return sketched_docs.select(
        *keys, explode("sketch.hashes").alias("hash")
    ).distinct()


def with_containment(sketched_docs: DataFrame, merged_sketch: DataFrame) -> DataFrame:
    """Add ``containment``: the estimated fraction of each document's shingles that occur in ``merged_sketch``.

    It is 0 for a document with no sampled hashes. ``sketched_docs`` is read more than once, so it should be persisted.
    """
    hashes = sketched_docs.select(
        "sketch.digest", explode("sketch.hashes").alias("hash")
    ).distinct()
    matched_hashes = salted_join(
        hashes,
        materialize_and_measure(merged_sketch.select("hash").distinct()),
        ["hash"],
        "left_semi",
    )
    hits_col = unique_column_name(sketched_docs, "hits")
    joined = join_lookup(
        sketched_docs,
        col("sketch.digest"),
        materialize_and_measure(matched_hashes.groupBy("digest").count()),
        hits_col,
    )
    return joined.withColumn(
        "containment", safe_divide(col(hits_col)["count"], size("sketch.hashes"))
    ).drop(hits_col)


def _count_shared_hashes(left: Column, right: Column) -> Column:
    return size(array_intersect(left["hashes"], right["hashes"]))


def _one_if_exact_match(left: Column, right: Column, estimate: Column) -> Column:
    return when(left["digest"] == right["digest"], 1.0).otherwise(estimate)
