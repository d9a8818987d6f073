"""Group near-duplicates by the Hamming distance of their SimHash fingerprints (Charikar, 2002).

The search finds every pair within the distance threshold. Identical fingerprints are deduplicated first. The 64 bits
are split into bands, and two fingerprints within distance k differ in at most k bands, so each combination of all but
k bands serves as a blocking key (Manku et al., 2007). Hot keys are salted into sub-buckets, and each pair of
sub-buckets is processed as a separate tile. Tasks use bit-sliced comparisons and emit a spanning forest rather than
all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, min_by, struct, to_json
from xxhash import xxh64_intdigest

from tastegrid.errors import InputError
from tastegrid.llm.batched import apply_row_udf
from tastegrid.llm.bit_slices import BITS, unpack_bits, find_component_roots
from tastegrid.llm.components import connected_components
from tastegrid.llm.expressions import clean_text_column
from tastegrid.llm.frames import join_lookup, row_key, unique_column_name
from tastegrid.operators.skew import find_hot_keys
from tastegrid.session import get_block_rows
from tastegrid.sources.workspace import Sized, materialize, materialize_and_measure

# Blocking keys are sized so that a bucket holds at most roughly this many unrelated fingerprints.
TYPICAL_BUCKET_ROWS = 1024


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash configuration: words per shingle and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 16:
            raise InputError(
                "shingle_words must be at least 1, and max_distance from 0 to 16"
            )


def fingerprint(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """

    def compute_simhash(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(settings.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(settings.seed)), np.uint64
        )
        majority_bits = 2 * unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(
            hashes
        )
        return int(np.packbits(majority_bits, bitorder="little").view(np.int64)[0])

    return apply_row_udf(compute_simhash, "long", text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Null and blank texts have fingerprint 0 and are matched like any other. Ids do not affect matching: rows that share
    an id are grouped by their own texts. ``component_id`` is null if every id in the group is null.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(clean_text_column(), settings).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, settings.max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per ``group_near_duplicates`` group: the one with the smallest id, nulls last.

    Ties are broken by row content, so exact duplicates are kept once and the result is deterministic.
    """
    fingerprints = docs.select(
        "doc_id",
        row_key().alias("row"),
        fingerprint(clean_text_column(), settings).alias("fingerprint"),
    )
    duplicates = materialize(
        group_fingerprints(materialize(fingerprints), settings.max_distance).filter(
            "members > 1"
        )
    )
    min_id_rows = (
        duplicates.filter("doc_id <=> component_id").groupBy("root", "row").count()
    )
    representatives = (
        min_id_rows.groupBy("root")
        .agg(F.min(struct("row", "count")).alias("winner"))
        .select("winner.*")
    )
    row_counts = duplicates.select("row", lit(0).alias("count")).unionByName(
        representatives
    )
    dedup_lookup = materialize_and_measure(
        row_counts.groupBy("row").agg(F.max("count").alias("winning_rows"))
    )

    dedup_col = unique_column_name(docs, "verdict")
    joined_df = join_lookup(docs, row_key(), dedup_lookup, dedup_col)
    representative_count = coalesce(joined_df[dedup_col]["winning_rows"], lit(1))
    unique_df = joined_df.filter(representative_count == 1).drop(dedup_col)
    if dedup_lookup.frame.filter("winning_rows > 1").isEmpty():
        return unique_df
    tied_df = (
        joined_df.filter(representative_count > 1)
        .drop(dedup_col)
        .select(row_key().alias("row"), struct("*").alias("whole"))
    )
    return unique_df.union(
        tied_df.groupBy("row")
        .agg(min_by("whole", to_json("whole")).alias("one"))
        .select("one.*")
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add each group's ``root``, ``component_id`` and ``members`` to a materialized table of ids and fingerprints."""
    distinct_fingerprints = materialize_and_measure(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), count("*").alias("rows")
        )
    )
    roots = materialize_and_measure(
        connected_components(
            _find_edges(distinct_fingerprints, max_distance)
        ).withColumnRenamed("node", "fingerprint")
    )
    root = coalesce("root", "fingerprint")
    by_root = distinct_fingerprints.frame.join(
        roots.lookup, "fingerprint", "left"
    ).groupBy(root.alias("root"))
    groups = materialize_and_measure(
        by_root.agg(
            expr("min(least) as component_id"), expr("sum(rows) members")
        ).filter("members > 1")
    )
    joined_df = materialize(
        fingerprints.join(roots.lookup, "fingerprint", "left").withColumn("root", root)
    )
    singleton_defaults = {
        "component_id": coalesce("component_id", "doc_id"),
        "members": coalesce("members", lit(1)),
    }
    return joined_df.join(groups.lookup, "root", "left").withColumns(singleton_defaults)


def build_key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bitmasks such that any two fingerprints within ``max_distance`` are equal under at least one.

    The number of masks affects only performance, not correctness.
    """

    def estimate_cost(num_bands: int) -> float:
        bucket_rows = num_fingerprints / 2 ** (
            BITS * (num_bands - max_distance) / num_bands
        )
        return math.comb(num_bands, max_distance) * (TYPICAL_BUCKET_ROWS + bucket_rows)

    best_num_bands = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    band_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            BITS * i // best_num_bands for i in range(best_num_bands + 1)
        )
    ]
    masks = [
        sum(subset)
        for subset in combinations(band_masks, best_num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_edges(distinct_fingerprints: Sized, max_distance: int) -> DataFrame:
    masks_sql = ", ".join(
        f"{mask}L" for mask in build_key_masks(distinct_fingerprints.rows, max_distance)
    )
    keyed_df = distinct_fingerprints.frame.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) as mask"
    )
    keyed_df = keyed_df.selectExpr(
        "xxhash64(mask, fingerprint & mask) as bucket", "fingerprint"
    )
    hot_keys = find_hot_keys(
        keyed_df, ["bucket"], max(get_block_rows(keyed_df.sparkSession) // 2, 1)
    )
    salted_df = keyed_df.join(hot_keys.lookup, "bucket", "left").selectExpr(
        "*",
        "int(pmod(xxhash64(fingerprint), pieces)) as piece",
        "explode_outer(sequence(0, pieces - 1)) as partner",
    )
    tiles = salted_df.filter("pieces is null or piece != partner").selectExpr(
        "xxhash64(bucket, least(piece, partner), greatest(piece, partner)) as tile",
        "fingerprint",
    )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            roots = fingerprints[
                find_component_roots(
                    fingerprints.view(np.uint64),
                    np.searchsorted(tile_ids, tile_ids, "right"),
                    max_distance,
                )
            ]
            yield pa.record_batch(
                {
                    "one": fingerprints[roots != fingerprints],
                    "other": roots[roots != fingerprints],
                }
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_spanning_forests, "one long, other long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer
