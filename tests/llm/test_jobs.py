"""End-to-end tests for the corpus jobs and pipeline. The insults and email addresses are synthetic test data."""

import html
import re

import pytest
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from tastegrid.llm import jobs
from tastegrid.llm.labels import is_held_out
from tastegrid.sources.tables import read_table
from tests.helpers import read_input, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    preserves_conflicting_columns,
    create_edge_case_documents,
    generate_text,
    table,
)

QUESTION = generate_text(500, 30)


def create_input_tables(spark, docs):
    return {
        "documents": docs,
        "labels": table(
            spark,
            [(0, 1, 0), (None, None, None)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": table(spark, [(1, QUESTION)], "item_id long, text string"),
    }


@pytest.mark.parametrize(
    ("job", "label", "least_accuracy"),
    [(jobs.classify_quality, "quality", 0.97), (jobs.classify_toxicity, "toxic", 0.93)],
)
def test_classifiers_meet_held_out_accuracy_without_label_leakage(
    spark, sample_data, job, label, least_accuracy
):
    labels = read_table(spark, sample_data, "labels")
    predictions = job(spark, sample_data)
    accuracy_df = (
        predictions.filter("held_out")
        .join(labels, "doc_id")
        .agg(avg((col("predicted") == col(label)).cast("int")))
    )
    assert accuracy_df.first()[0] >= least_accuracy
    flipped_labels = labels.withColumn(
        label, when(is_held_out(), 1 - col(label)).otherwise(col(label))
    )
    docs = read_table(spark, sample_data, "documents").select("doc_id", "text")
    assert collect_sorted_rows(
        job(spark, {"documents": docs, "labels": flipped_labels})
    ) == collect_sorted_rows(predictions)


def test_extracts_exact_article_text_from_every_sample_page(spark, sample_data):
    def extract_article(page_html):
        blocks = re.split(
            "</?p>|</?h1>|<br>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        block_words = (
            html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    expected = sorted(
        (page["page_id"], extract_article(page["html"]))
        for page in read_input(sample_data, "pages").to_pylist()
    )
    assert (
        collect_sorted_rows(jobs.extract_pages(spark, sample_data), "page_id", "text")
        == expected
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(6)]
    texts += [f"{generate_text(6)} you stupid idiot", texts[0], f"{texts[1]} more"]
    texts += [f"{generate_text(9)} {QUESTION}", "mail a@b.example"]
    docs = table(
        spark,
        [(doc_id, text, "web", len(text)) for doc_id, text in enumerate(texts)],
        f"{DOCUMENTS_SCHEMA}, n_chars long",
    )
    mixed_docs = corpus_pipeline.run(
        spark, create_input_tables(spark, docs), output_dir=str(tmp_path)
    )
    stage_outputs = [
        read_table(spark, str(tmp_path), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        sorted({*range(11)} - {row.doc_id for row in stage_df.collect()})
        for stage_df in stage_outputs
    ] == [
        [6],
        [6, 7, 8],
        [6, 7, 8, 9],
        [6, 7, 8, 9],
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_outputs)
    assert collect_sorted_rows(stage_outputs[-1], "text", "n_chars") == sorted(
        (text, len(text)) for text in [*texts[:6], "mail [EMAIL]"]
    )
    assert sum(len(row.text.split()) for row in mixed_docs.collect()) == pytest.approx(
        1.5 * 1202, abs=100
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (9, 5, 5, 9, None))),
)
def test_every_stage_handles_edge_cases_and_empty_input(spark, stage, kept):
    docs = create_edge_case_documents(spark, QUESTION)
    rows = stage(spark, docs, create_input_tables(spark, docs)).collect()
    assert preserves_conflicting_columns(rows)
    assert len(rows) == kept if kept else all(row.text.strip() for row in rows)
    empty_docs = table(spark, [], DOCUMENTS_SCHEMA)
    assert (
        stage(spark, empty_docs, create_input_tables(spark, empty_docs)).collect() == []
    )
