"""Build a weighted training mix from raw documents, removing toxic content, near-duplicates, benchmark leaks and PII.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tastegrid.llm.decontamination import drop_contaminated
from tastegrid.llm.jobs import select_training_labels
from tastegrid.llm.mixing import mix_documents
from tastegrid.llm.personal_data import redact_personal_data
from tastegrid.llm.simhash import SimHashSettings, drop_near_duplicates
from tastegrid.llm.toxicity import drop_toxic, fit_toxicity
from tastegrid.sources.tables import read_table, repartition_if_small, write_table
from tastegrid.sources.workspace import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    labels = select_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    return drop_toxic(
        docs,
        fit_toxicity(
            repartition_if_small(read_table(spark, sf_dir, "documents")), labels
        ),
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with changed values. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that reveal it, then recompute ``n_chars``. All rows are kept and nulls are preserved."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights, with one row per ``copy``. Texts with no words are excluded."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("source_mixing", mix_to_weights),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply all stages to ``documents``. Each writes ``<stage>.parquet`` in ``output_dir`` for the next to read."""
    target_dir = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, repartition_if_small(docs), sf_dir), target_dir, name
        )
    return docs
