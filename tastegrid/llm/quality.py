"""Score text quality with gradient-boosted trees trained on language-agnostic text statistics."""

import unicodedata
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tastegrid.llm.batched import apply_row_udf
from tastegrid.llm.boosting import BoostingSettings, Forest, fit_forest
from tastegrid.llm.expressions import clean_text_column
from tastegrid.llm.labels import sample_labelled_rows

QUALITY_THRESHOLD = 0.7
CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "prose_mark", "symbol")
STATISTIC_NAMES = (
    *(
        "log_words",
        "word_length",
        "words_per_line",
        "short_words",
        "plain_words",
        "distinct_words",
        "top_word",
    ),
    *("distinct_word_pairs", "distinct_lines", "finished_lines", "compression"),
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the full text's features in ``STATISTIC_NAMES`` order. Null or empty texts get all zeros."""
    class_lookup = np.array(
        [
            CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
            for code_point in range(1 << 16)
        ],
        np.uint8,
    )
    return docs.withColumn(
        "statistics",
        apply_row_udf(
            lambda text: _compute_statistics(text, class_lookup),
            "array<double>",
            clean_text_column(),
        ),
    )


def fit_quality(
    features_df: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_labels: int = 100_000,
) -> Forest:
    """Train the model on the ``statistics`` of a random sample of up to ``max_labels`` labelled ids, one row per id."""
    sample_df = sample_labelled_rows(
        features_df.select("doc_id", "statistics"), labels, max_labels, settings.seed
    )
    train_table = (
        sample_df.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_forest(
        _matrix(train_table["statistics"].combine_chunks()),
        train_table["label"].to_numpy(),
        settings,
    )


def score_quality(
    features_df: DataFrame, forest: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1 based only on ``statistics``, and the thresholded label ``predicted``.

    Empty texts get no special handling. A forest trained without any labels scores every row 0.5.
    """

    @arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.probability(_matrix(statistics)))

    scored_df = features_df.withColumn("score", predict_probability("statistics"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_statistics(text: str, class_lookup: np.ndarray) -> list[float]:
    if not text:
        return [0.0] * len(STATISTIC_NAMES)
    words = text.split()
    lines = [line.strip() for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    text_bytes = text.encode()
    num_words = max(len(words), 1)
    num_lines = max(len(lines), 1)
    char_classes = class_lookup.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    return [
        np.log1p(len(words)),
        sum(map(len, words)) / num_words,
        np.log1p(len(words) / num_lines),
        sum(count for word, count in word_counts.items() if len(word) <= 3) / num_words,
        sum(map(str.isalpha, words)) / num_words,
        len(word_counts) / num_words,
        max(word_counts.values(), default=0) / num_words,
        (len(set(pairwise(words))) + 1) / num_words,
        len(set(lines)) / num_lines,
        sum(line.endswith((".", "?", "!", '"', "。")) for line in lines) / num_lines,
        min(len(zlib.compress(text_bytes, 1)) / len(text_bytes), 1.0),
        *np.bincount(char_classes, minlength=len(CHARACTER_CLASSES)) / len(text),
    ]


def _classify_character(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return "upper" if character.isupper() else "lower"
    if character.isdigit():
        return "digit"
    if character.isspace():
        return "space"
    return "prose_mark" if character in ".,;:'\"?()-’“”。、" else "symbol"


def _matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
