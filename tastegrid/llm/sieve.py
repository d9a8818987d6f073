"""Prefilter the large side of a join before the shuffle, when the other side is too large to broadcast.

The other side's keys are stored in a blocked Bloom filter (Putze et al., 2007), where each key sets a few bits in one
64-bit word. The filter is a regular DataFrame of words, capped in size to fit the broadcast limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
)

from tastegrid.llm.frames import unique_column_name
from tastegrid.session import get_broadcast_bytes
from tastegrid.sources.workspace import Sized

# Gives a false positive rate of about 1 in 200. The rate rises once the broadcast limit caps the filter size.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4
# Size of one Bloom filter row, as measured by the workspace.
WORD_BYTES = 32


def prefilter_by_key(df: DataFrame, build_side: Sized, key_col: str) -> DataFrame:
    """Keep rows whose ``key_col`` (a 64-bit hash) is in ``build_side``, plus a few false positives. Drop null keys."""
    num_words = max(
        min(
            build_side.rows // KEYS_PER_WORD,
            get_broadcast_bytes(df.sparkSession) // WORD_BYTES,
        ),
        1,
    )
    word_index = pmod(shiftrightunsigned(key_col, 6 * BITS_PER_KEY), lit(num_words))
    key_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_col}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
    )
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_filter = build_side.frame.groupBy(word_index.alias(word_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    # Use an inner join: a semi-join would be pushed below the key's projection and recompute the key for every bit.
    filtered_df = df.join(
        broadcast(bloom_filter),
        (word_index == col(word_col))
        & (key_mask.bitwiseAND(col(bits_col)) == key_mask),
    )
    return filtered_df.drop(word_col, bits_col)
