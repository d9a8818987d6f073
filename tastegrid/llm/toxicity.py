"""Score toxicity by density: the total weight of a document's lexicon matches per word.

The lexicon is seeded with a short list of insults. Training on labelled documents adds words and stems, in any
language, that occur mostly in toxic documents, and fits a logistic calibration from density to probability.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    split,
    substring,
    transform,
    xxhash64,
)

from tastegrid.llm.batched import apply_row_udf
from tastegrid.llm.expressions import let, clean_text_column
from tastegrid.llm.labels import sample_labelled_rows
from tastegrid.llm.lexicon import STEM_WILDCARD, Lexicon, normalise_words, fold_entry
from tastegrid.sources.tables import local_table
from tastegrid.sources.workspace import materialize, measure_size

# Common English abusive terms. The less ambiguous a term is, the higher its weight.
SEED_WEIGHTS = {
    **dict.fromkeys(
        (
            "kill yourself",
            "go to hell",
            "piece of shit",
            "fuck you",
            "asshole",
            "bitch",
            "scumbag",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "idiot",
            "idiots",
            "moron",
            "morons",
            "imbecile",
            "bastard",
            "scum",
            "dumbass",
        ),
        0.8,
    ),
    **dict.fromkeys(
        ("stupid", "loser", "losers", "pathetic", "shut up", "fucking", "hate you"), 0.5
    ),
    **dict.fromkeys(
        ("worthless", "disgusting", "dumb", "jerk", "trash", "garbage"), 0.25
    ),
}
# Phrases in which the seed terms are benign.
ALLOWLIST_PHRASES = (
    *(
        "trash can",
        "trash bag",
        "trash bin",
        "take out the trash",
        "garbage collection",
        "garbage collector",
    ),
    *(
        "soap scum",
        "pond scum",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "dumb luck",
    ),
)
TOXICITY_THRESHOLD = 0.3

# Pseudocount added to each word's benign document count, and the exponent applied to the resulting toxic ratio.
# Together they give near-zero weight to the many rare words that appear in a toxic document by chance.
UNSEEN_HARMLESS, SHARPNESS = 2, 4
FEWEST_TOXIC_TEXTS, LIGHTEST_WEIGHT = 2, 0.01
# Stem lengths, and the minimum distinct words needed to learn a stem, so that "worthless" does not flag "worth".
STEM_LETTERS, FEWEST_STEM_WORDS = (5, 6, 7), 3
# A term is incidental in a document if its weight is below this fraction of the document's highest term weight.
INCIDENTAL_TERM_RATIO = 0.15
# Strength of the seed weight prior, as an equivalent number of labelled documents.
SEED_PSEUDOCOUNT = 4
# Added to every document's word count so that a single word cannot dominate a very short document.
LENGTH_SMOOTHING = 30
DENSITY_FLOOR = 1e-3
# Intercept and slope on log density, used when there are no labels: probability 0.5 at one insult per 150 words.
DEFAULT_PLATT_PARAMS = (14.6, 3.0)

# Maps each term to its (toxic, benign) document frequencies.
TextCounts = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: tuple[float, float] = DEFAULT_PLATT_PARAMS

    @classmethod
    def of(
        cls,
        weights: Mapping[str, float] = SEED_WEIGHTS,
        exceptions: Sequence[str] = ALLOWLIST_PHRASES,
    ) -> "ToxicityModel":
        """Build a model from unnormalised lexicon terms, without training. ``idiot*`` also matches ``idiotic``."""
        normalised_weights = {
            fold_entry(term): weight for term, weight in weights.items()
        }
        return cls(Lexicon(normalised_weights, map(fold_entry, exceptions)))

    def probability(self, text: str) -> float:
        words = normalise_words(text)
        total_weight = sum(
            self.lexicon.weights[term] for term in self.lexicon.hits(words)
        )
        logit = self.curve[0] + self.curve[1] * _log_density(total_weight, len(words))
        return (1 + math.tanh(logit / 2)) / 2 if total_weight else 0.0

    def score(self) -> Column:
        return apply_row_udf(self.probability, "double", clean_text_column())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel.of(),
    max_labels: int = 20_000,
    max_entries: int = 20_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on a random sample of at most ``max_labels`` labelled ids, keeping at most ``max_entries`` terms.

    Exact duplicates and most near-duplicates count once. A term is not learnt if terms with much higher weights explain
    most of its toxic documents. Calibration uses leave-one-out densities, so a document's label does not leak into its
    own term weights. Returns ``base_model`` unchanged unless the sample has both toxic and benign examples.
    """
    sample = _deduplicate_texts(
        sample_labelled_rows(docs.select("doc_id", "text"), labels, max_labels, seed)
    )
    if sample.select("label").distinct().count() < 2:
        return base_model
    seeds = base_model.lexicon.weights
    occurrences = sample.select(
        "family",
        "label",
        explode(_extract_words_and_stems(col("folded"))).alias("entry"),
    )
    counts = _drop_incidental_terms(
        _count_texts(sample, occurrences, list(seeds), max_entries), occurrences, seeds
    )

    def get_weight(
        term: str, held_out_toxic: int = 0, held_out_benign: int = 0
    ) -> float:
        """Return the highest weight among the term and its stems, excluding the held-out documents."""
        if term not in counts:
            return seeds[term]
        forms = counts.keys() & {
            term,
            *(term[:length] + STEM_WILDCARD for length in STEM_LETTERS),
        }
        return max(
            _compute_term_weight(
                counts[form][0] - held_out_toxic,
                counts[form][1] - held_out_benign,
                seeds.get(form),
            )
            for form in forms
        )

    lexicon = Lexicon(
        {term: get_weight(term) for term in (*seeds, *counts)},
        base_model.lexicon.exceptions,
    )

    def leave_one_out_density(normalised_text: str, label: int) -> float:
        words = normalised_text.split()
        return _log_density(
            sum(get_weight(term, label, 1 - label) for term in lexicon.hits(words)),
            len(words),
        )

    densities = sample.select(
        F.round(
            apply_row_udf(leave_one_out_density, "double", "folded", "label"), 2
        ).alias("density"),
        "label",
    )
    histogram = np.array(
        sorted(densities.groupBy("density", "label").count().collect())
    )
    return ToxicityModel(lexicon, _fit_platt_scaling(*histogram.T) or base_model.curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` based only on the text. Null text and text without lexicon matches score 0."""
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows with null or empty text are kept."""
    return docs.filter(model.score() < threshold)


def _deduplicate_texts(labelled_docs: DataFrame) -> DataFrame:
    """Keep one normalised text per ``label`` and ``family``, a word-trigram MinHash that most near-duplicates share."""

    def compute_minhash(words: Column) -> Column:
        hashes = transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
        )
        return array_min(hashes)

    normalised = labelled_docs.select(
        "label",
        apply_row_udf(
            lambda text: " ".join(normalise_words(text)), "string", clean_text_column()
        ).alias("folded"),
    )
    duplicate_groups = normalised.withColumn(
        "family", let(split("folded", " "), compute_minhash)
    ).groupBy("family", "label")
    return materialize(duplicate_groups.agg(F.min("folded").alias("folded")))


def _extract_stems(words: Column) -> Column:
    def truncate_words(length: int) -> Column:
        eligible_words = F.filter(words, lambda word: F.length(word) >= length)
        return transform(
            eligible_words,
            lambda word: concat(substring(word, 1, length), lit(STEM_WILDCARD)),
        )

    return concat(*map(truncate_words, STEM_LETTERS))


def _extract_words_and_stems(normalised_text: Column) -> Column:
    return let(
        array_distinct(split(normalised_text, " ")),
        lambda words: concat(words, array_distinct(_extract_stems(words))),
    )


def _count_texts(
    sample: DataFrame, occurrences: DataFrame, seeds: list[str], max_entries: int
) -> TextCounts:
    """Return document frequencies for the seed terms and the most predictive other words and stems."""
    doc_freqs = occurrences.groupBy("entry").agg(
        F.sum("label").alias("toxic"), expr("sum(1 - label) as harmless")
    )
    toxic_words = (
        sample.filter("label = 1")
        .select(explode(split("folded", " ")).alias("word"))
        .distinct()
    )
    stem_counts = (
        toxic_words.select(explode(_extract_stems(array("word"))).alias("entry"))
        .groupBy("entry")
        .count()
    )
    toxic_ratio = col("toxic") / (col("toxic") + col("harmless") + UNSEEN_HARMLESS)
    (base_rate,) = sample.agg(avg("label")).first()
    min_ratio = max(LIGHTEST_WEIGHT ** (1 / SHARPNESS), base_rate + (1 - base_rate) / 4)
    is_seed = col("entry").isin(seeds)
    candidates = doc_freqs.filter(
        is_seed | ((col("toxic") >= FEWEST_TOXIC_TEXTS) & (toxic_ratio >= min_ratio))
    )
    candidates = candidates.join(
        stem_counts.filter(~is_seed & (col("count") < FEWEST_STEM_WORDS)),
        "entry",
        "left_anti",
    )
    top_terms = candidates.orderBy(is_seed.desc(), toxic_ratio.desc(), "entry").take(
        max_entries
    )
    return {term: (toxic, benign) for term, toxic, benign in top_terms}


def _drop_incidental_terms(
    counts: TextCounts, occurrences: DataFrame, seeds: Mapping[str, float]
) -> TextCounts:
    """Keep the seed terms and the terms that are non-incidental in at least half of their toxic documents."""
    rows = [
        (term, _compute_term_weight(toxic - 1, benign, seeds.get(term)))
        for term, (toxic, benign) in counts.items()
        if toxic
    ]
    leave_one_out_weights = measure_size(
        local_table(occurrences.sparkSession, rows, "entry string, weight double")
    )
    weighted = occurrences.filter("label = 1").join(
        leave_one_out_weights.lookup, "entry"
    )
    weighted = weighted.withColumn(
        "heaviest", F.max("weight").over(Window.partitionBy("family"))
    )
    non_incidental = (
        weighted.filter(col("weight") >= INCIDENTAL_TERM_RATIO * col("heaviest"))
        .groupBy("entry")
        .count()
        .collect()
    )
    selected_terms = {
        term
        for term, num_docs in non_incidental
        if num_docs >= max(FEWEST_TOXIC_TEXTS, counts[term][0] / 2)
    }
    return {
        term: freqs
        for term, freqs in counts.items()
        if term in selected_terms or term in seeds
    }


def _compute_term_weight(toxic: int, benign: int, seed_weight: float | None) -> float:
    if seed_weight is not None:
        return (
            (toxic + SEED_PSEUDOCOUNT * seed_weight ** (1 / SHARPNESS))
            / (toxic + benign + SEED_PSEUDOCOUNT)
        ) ** SHARPNESS
    return (
        (toxic / (toxic + benign + UNSEEN_HARMLESS)) ** SHARPNESS
        if toxic >= FEWEST_TOXIC_TEXTS
        else 0.0
    )


def _log_density(total_weight: float, num_words: int) -> float:
    return math.log(total_weight / (num_words + LENGTH_SMOOTHING) + DENSITY_FLOOR)


def _fit_platt_scaling(
    density: np.ndarray, label: np.ndarray, counts: np.ndarray
) -> tuple[float, float] | None:
    """Fit Platt scaling with Newton's method. Return None unless toxic documents have the higher mean log density."""
    toxic = counts @ label
    benign = counts @ (1 - label)
    if (counts * label) @ density / toxic <= (
        counts * (1 - label)
    ) @ density / benign + 1e-9:
        return None
    target = np.where(label == 1, (toxic + 1) / (toxic + 2), 1 / (benign + 2))
    design_matrix = np.column_stack([np.ones(len(density)), density])
    params = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design_matrix @ params / 2)) / 2
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + 1e-6 * np.eye(2)
        params += np.linalg.solve(
            hessian, design_matrix.T @ (counts * (target - probs))
        )
    return float(params[0]), float(params[1])
