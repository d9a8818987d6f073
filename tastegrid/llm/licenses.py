"""Identifies the licence statements in documents, paragraph by paragraph.

A multinomial logistic regression over sparse word unigrams and bigrams is trained on templates augmented with word
dropout and on negative examples sampled from the corpus. Held-out examples, including unseen licences with no family
of their own, calibrate its probabilities and the threshold below which the result is ``unknown``. A family is assigned
only if the paragraph also overlaps one of that family's templates. The fitted model is a single column expression, so
scanning needs no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tastegrid.llm.expressions import (
    typed_literal,
    let,
    safe_divide,
    extract_terms,
    clean_text_column,
)
from tastegrid.llm.license_templates import (
    FUNCTION_WORDS,
    LICENSE_NAMES,
    NO_LICENSE,
    UNKNOWN,
    templates,
)
from tastegrid.operators.ordering import sample_distinct
from tastegrid.sources.workspace import materialize

# Number of augmented variants per sentence that names a licence and per notice, and the word dropout rate.
NAME_VARIANTS = 8
NOTICE_VARIANTS = 40
DROPPED_WORDS = 0.15
# Half of a notice's variants are cropped to this many words to simulate a line of wrapped text.
LINE_WORDS = 12
# One in this many examples is held out for calibration.
CALIBRATION_STEP = 4
# Tolerated fraction of held-out unknown-licence paragraphs that are misclassified as a known family.
FALSE_FAMILY_RATE = 0.05
MIN_SHARED_BIGRAMS = 2


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier.

    ``weights`` has a row per n-gram in ``vocabulary`` and a column per family. ``templates`` holds the bigrams of each
    family's templates.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[str]]]
    temperature: float = 1.0
    min_probability: float = 0.5

    def logits(self, tokens: Column) -> Column:
        vocabulary = typed_literal(self.vocabulary, "array<string>")
        weights = typed_literal(self.weights, "array<array<double>>")

        def add_weights(logits: Column, ngram: Column) -> Column:
            return zip_with(
                logits,
                weights[array_position(vocabulary, ngram) - 1],
                lambda acc, x: acc + x,
            )

        features = array_distinct(
            F.filter(
                concat(tokens, _bigrams(tokens)),
                lambda ngram: ngram.isin(self.vocabulary),
            )
        )
        return aggregate(
            features, typed_literal(self.intercepts, "array<double>"), add_weights
        )

    def probabilities(self, tokens: Column) -> Column:
        def exponentiate(logits: Column) -> Column:
            return transform(
                logits,
                lambda logit: exp((logit - array_max(logits)) / self.temperature),
            )

        def normalise(values: Column) -> Column:
            total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
            return let(
                total,
                lambda denominator: transform(
                    values, lambda value: value / denominator
                ),
            )

        return let(let(self.logits(tokens), exponentiate), normalise)


def fit_licenses(
    docs: DataFrame, n_negatives: int = 2000, seed: int = 42
) -> LicenseModel:
    """Train on the built-in templates and on one paragraph from each of ``n_negatives`` random documents."""
    template_df = _load_template_examples(docs.sparkSession)
    template_rows = template_df.select(
        "family", _bigrams(col("tokens")).alias("pairs"), "tokens"
    ).collect()
    families = sorted({row.family for row in template_rows})
    ngrams = {
        ngram
        for row in template_rows
        if row.family != NO_LICENSE
        for ngram in row.tokens + row.pairs
    }
    vocabulary = sorted(
        (ngram for ngram in ngrams if set(ngram.split()) - set(FUNCTION_WORDS)),
        key=lambda g: (len(g), g),
    )

    examples = _augment_with_word_dropout(template_df, seed).unionByName(
        _sample_negatives(docs, n_negatives, seed)
    )
    examples = examples.withColumn(
        "label", array_position(lit(families), col("family")) - 1
    )
    examples = materialize(
        examples.repartition(1).sortWithinPartitions("label", "tokens", "held_out")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    train_df = examples.filter("not held_out").withColumn(
        "grams", concat("tokens", _bigrams(col("tokens")))
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    lr_model = estimator.fit(
        materialize(vectorizer.transform(train_df).select("label", "features"))
    )

    family_bigrams = [
        [sorted(set(row.pairs)) for row in template_rows if row.family == family]
        for family in families
    ]
    weights = lr_model.coefficientMatrix.toArray().T
    intercepts = lr_model.interceptVector.toArray()
    model = LicenseModel(
        families,
        vocabulary,
        weights.round(3).tolist(),
        intercepts.round(3).tolist(),
        family_bigrams,
    )
    return _calibrate_model(model, examples.filter("held_out"))


def find_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.5
) -> DataFrame:
    """Add the array column ``licenses``, with an entry for each paragraph that states a licence, in text order.

    Each line of the text is a paragraph. An entry has the zero-based ``paragraph`` index, the classifier's ``guess``
    and its ``probability``, the ``similarity`` to the guess's nearest template, and the ``family``: the guess if it
    meets both the probability and similarity thresholds, else ``unknown``. Null or empty text produces no entries, and
    document ids are not used.
    """
    families = lit(model.families)
    no_license_index = model.families.index(NO_LICENSE)
    # Every n-gram in the vocabulary contains one of these unigrams, so a paragraph without any has no features.
    unigrams = [ngram for ngram in model.vocabulary if " " not in ngram]

    def build_entry(tokens: Column, index: Column, probabilities: Column) -> Column:
        probability = array_max(probabilities)
        best = (array_position(probabilities, probability) - 1).cast("int")

        def build_struct(similarity: Column) -> Column:
            is_confident = (probability >= model.min_probability) & (
                similarity >= min_similarity
            )
            fields = {
                "family": when(is_confident, families[best]).otherwise(UNKNOWN),
                "guess": families[best],
            }
            fields = {
                "paragraph": index,
                **fields,
                "probability": probability,
                "similarity": similarity,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        family_templates = typed_literal(
            model.templates, "array<array<array<string>>>"
        )[best]
        return when(
            best != no_license_index,
            let(
                let(
                    _bigrams(tokens),
                    lambda bigrams: _max_bigram_overlap(bigrams, family_templates),
                ),
                build_struct,
            ),
        )

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def classify_tokens(tokens: Column) -> Column:
            scored = let(
                model.probabilities(tokens),
                lambda probabilities: build_entry(tokens, index, probabilities),
            )
            return when(exists(tokens, lambda token: token.isin(unigrams)), scored)

        return let(extract_terms(paragraph), classify_tokens)

    entries = transform(split(clean_text_column(), "\n"), classify_paragraph)
    return docs.withColumn(
        "licenses", F.filter(entries, lambda entry: entry.isNotNull())
    )


def _load_template_examples(spark: SparkSession) -> DataFrame:
    unseen = LICENSE_NAMES[UNKNOWN][::CALIBRATION_STEP]
    rows = [
        dict(family=family, name=name, text=text, unseen=name in unseen)
        for family, name, text in templates()
    ]
    schema = (
        "array<struct<family: string, name: string, text: string, unseen: boolean>>"
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(typed_literal(rows, schema)))
        .withColumn("tokens", extract_terms(col("text")))
    )


def _augment_with_word_dropout(template_df: DataFrame, seed: int) -> DataFrame:
    """Generate template variants with random words dropped. Licence names stay intact, as they determine the label."""

    def hash_uniform(*salt: Column) -> Column:
        return pmod(xxhash64(lit(seed), "text", "variant", *salt), lit(1000)) / 1000

    is_notice = col("name") == col("text")
    n_variants = when(is_notice, NOTICE_VARIANTS).otherwise(NAME_VARIANTS)
    df = template_df.withColumn(
        "fixed", extract_terms(when(is_notice, "").otherwise(col("name")))
    )
    df = df.withColumn("variant", explode(sequence(lit(1), n_variants)))
    sampled_tokens = F.filter(
        "tokens",
        lambda token, i: array_contains("fixed", token)
        | (hash_uniform(i) >= DROPPED_WORDS),
    )
    line = F.slice(
        sampled_tokens,
        (hash_uniform() * greatest(size(sampled_tokens) - LINE_WORDS + 1, lit(0))).cast(
            "int"
        )
        + 1,
        LINE_WORDS,
    )
    return df.select(
        "family",
        when(is_notice & (col("variant") > NOTICE_VARIANTS // 2), line)
        .otherwise(sampled_tokens)
        .alias("tokens"),
        (col("unseen") | (col("variant") % CALIBRATION_STEP == 0)).alias("held_out"),
    ).filter(size("tokens") > 1)


def _sample_negatives(docs: DataFrame, n_negatives: int, seed: int) -> DataFrame:
    """Sample corpus paragraphs as negative examples. They are unlabelled, so any that mention licensing are excluded."""
    lines = split(clean_text_column(), "\n")
    text_hash = xxhash64(lit(seed), clean_text_column())
    sampled_docs = sample_distinct(
        docs.select("doc_id", "text"), "doc_id", n_negatives, seed
    )
    sampled_lines = sampled_docs.select(
        lines[pmod(text_hash, size(lines)).cast("int")].alias("line")
    )
    return sampled_lines.filter(
        ~col("line").rlike("(?i)licen[cs]|copyright|r[eé]serv|public domain|permission")
    ).select(
        lit(NO_LICENSE).alias("family"),
        extract_terms(col("line")).alias("tokens"),
        (pmod(xxhash64("line"), lit(CALIBRATION_STEP)) == 0).alias("held_out"),
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Choose the temperature that minimises log loss, then a probability threshold that unknown licences rarely meet."""
    rows = held_out.select(
        "label", model.logits(col("tokens")).alias("logits")
    ).collect()
    labels = np.array([row.label for row in rows])
    logits = np.array([row.logits for row in rows])

    def log_softmax(temperature: float) -> np.ndarray:
        return logits / temperature - np.logaddexp.reduce(
            logits / temperature, axis=1, keepdims=True
        )

    temperature = max(
        np.geomspace(0.25, 4, 33),
        key=lambda t: np.choose(labels, log_softmax(t).T).sum(),
    )
    known_mask = [family not in (UNKNOWN, NO_LICENSE) for family in model.families]
    false_family_probs = np.exp(log_softmax(temperature))[
        labels == model.families.index(UNKNOWN)
    ][:, known_mask].max(axis=1)
    threshold = max(
        model.min_probability, np.quantile(false_family_probs, 1 - FALSE_FAMILY_RATE)
    )
    return replace(
        model, temperature=float(temperature), min_probability=float(threshold)
    )


def _bigrams(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, size(tokens))
    return transform(next_tokens, lambda token, i: concat_ws(" ", tokens[i], token))


def _max_bigram_overlap(bigrams: Column, candidates: Column) -> Column:
    """Return the highest overlap coefficient between a paragraph's bigrams and those of any candidate template."""

    def compute_overlap(template: Column) -> Column:
        min_size = least(
            greatest(size(bigrams), lit(MIN_SHARED_BIGRAMS)), size(template)
        )
        return safe_divide(size(array_intersect(bigrams, template)), min_size)

    return array_max(transform(candidates, compute_overlap))
