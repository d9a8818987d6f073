"""Jobs that apply one corpus operator to a whole table and return a result for every row.

They read ``documents`` (``doc_id``, ``text``, ``source``), ``pages`` (``page_id``, ``url``, ``html``), ``benchmark``
(``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``, ``toxic``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from tastegrid.llm import (
    decontamination,
    licenses,
    mixing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from tastegrid.llm.fingerprints import SketchSettings, with_sketch
from tastegrid.llm.labels import is_held_out
from tastegrid.llm.license_templates import NO_LICENSE, UNKNOWN
from tastegrid.llm.spans import format_spans, filter_spans_by_kind
from tastegrid.llm.wrappers import extract_text
from tastegrid.sources.dataset import Tables
from tastegrid.sources.tables import read_table, repartition_if_small
from tastegrid.sources.workspace import materialize


def sketch_documents(
    spark: SparkSession, data: Tables, *, settings: SketchSettings = SketchSettings()
) -> DataFrame:
    """Compute each document's ``sketch``, which can be stored, merged and compared with others."""
    return with_sketch(_read_documents(spark, data), settings).select(
        "doc_id", "sketch"
    )


def mix_sources(
    spark: SparkSession,
    data: Tables,
    *,
    settings: mixing.MixSettings = mixing.MixSettings(),
) -> DataFrame:
    """Report the number of words ``taken`` from each document by the weighted mix, with its source's size and target."""
    mix_plan = mixing.assign_copies(_read_documents(spark, data), settings)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "rate",
        "copies",
    )


def extract_pages(spark: SparkSession, data: Tables) -> DataFrame:
    """Extract the main ``text`` of each web page, with its length in code points."""
    extracted = extract_text(repartition_if_small(read_table(spark, data, "pages")))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def classify_quality(
    spark: SparkSession, data: Tables, *, threshold: float = quality.QUALITY_THRESHOLD
) -> DataFrame:
    """Compute each document's quality ``score`` with a model trained on the labels that are not ``held_out``."""
    doc_stats = materialize(
        quality.with_statistics(_read_documents(spark, data)).select(
            "doc_id", "statistics"
        )
    )
    forest = quality.fit_quality(
        doc_stats, select_training_labels(read_table(spark, data, "labels"), "quality")
    )
    return _build_score_report(quality.score_quality(doc_stats, forest, threshold))


def classify_toxicity(
    spark: SparkSession, data: Tables, *, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Compute each document's toxicity ``score`` with a model trained on the labels that are not ``held_out``."""
    docs = _read_documents(spark, data)
    model = toxicity.fit_toxicity(
        docs, select_training_labels(read_table(spark, data, "labels"), "toxic")
    )
    return _build_score_report(toxicity.score_toxicity(docs, model, threshold))


def scan_licenses(spark: SparkSession, data: Tables) -> DataFrame:
    """Report each document's most likely ``license``, or ``none``, and all its ``statements`` as ``family:paragraph``."""
    docs = _read_documents(spark, data)
    scanned = licenses.find_licenses(docs, licenses.fit_licenses(docs))
    candidates = transform(
        "licenses",
        lambda entry: struct(
            (entry["family"] != UNKNOWN).alias("named"),
            *(
                entry[field].alias(field)
                for field in ("probability", "similarity", "family")
            ),
        ),
    )
    statements = transform(
        "licenses", lambda entry: concat_ws(":", entry["family"], entry["paragraph"])
    )
    return scanned.select(
        "doc_id",
        coalesce(array_max(candidates)["family"], lit(NO_LICENSE)).alias("license"),
        *(
            array_max(candidates)[field].alias(field)
            for field in ("probability", "similarity")
        ),
        size("licenses").cast("long").alias("n_statements"),
        array_join(statements, ",").alias("statements"),
    )


def scan_personal_data(spark: SparkSession, data: Tables) -> DataFrame:
    """Report each document's PII counts by kind, and the ``spans`` of the PII and of terms that reveal it."""
    scanned = personal_data.find_personal_data(_read_documents(spark, data))
    return _build_span_report(
        scanned, [detector.kind for detector in personal_data.DETECTORS]
    )


def scan_secrets(spark: SparkSession, data: Tables) -> DataFrame:
    """Report each document's generic secret counts by kind, and the ``spans`` of all secrets."""
    scanned = secret_scan.find_secrets(_read_documents(spark, data))
    return _build_span_report(
        scanned, [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def group_near_copies(
    spark: SparkSession,
    data: Tables,
    *,
    settings: simhash.SimHashSettings = simhash.SimHashSettings(),
) -> DataFrame:
    """Report each document's SimHash ``fingerprint`` in hexadecimal, and the minimum id in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(_read_documents(spark, data), settings)
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def flag_benchmark_leaks(
    spark: SparkSession,
    data: Tables,
    *,
    settings: decontamination.ContaminationSettings = decontamination.ContaminationSettings(),
) -> DataFrame:
    """Report whether each document is ``contaminated`` by a benchmark item, and which item matches best."""
    flagged = decontamination.flag_contaminated(
        _read_documents(spark, data), read_table(spark, data, "benchmark"), settings
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "changed_slots"
    )


def select_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Select one column of the label table as ``label``, excluding held-out documents."""
    return labels.filter(~is_held_out()).select("doc_id", col(column).alias("label"))


def _read_documents(spark: SparkSession, data: Tables) -> DataFrame:
    return repartition_if_small(read_table(spark, data, "documents"))


def _build_score_report(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _build_span_report(scanned: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise spans per document. ``base_sha256`` hashes the spans of ``base_kinds`` so scans are easy to compare."""
    spans = col("spans")
    return scanned.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
