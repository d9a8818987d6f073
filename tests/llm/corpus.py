"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.sources.tables import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba de fi go hu ka lé mi no pu ra sö te vi wo zu".split()
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "count",
        "digest",
        "hash",
        "label",
        "tokens",
        "number",
        "raw",
        "start",
        "host",
        "model",
        "root",
    ),
    *(
        "_verdict",
        "_leak",
        "_mix",
        "_size",
        "_revealing",
        "_candidate",
        "_wrapper",
        "_spans",
        "_leak_key",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate random lowercase text. Texts with different seeds share words but no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return local_table(spark, rows, schema).repartition(2)


def create_edge_case_documents(spark: SparkSession, target_text: str) -> DataFrame:
    """Create documents that cover edge cases.

    Includes nulls in every document column, blank texts, a duplicate row, a duplicate id, and a very long text ending
    in ``target_text``.
    """
    rows = [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, target_text, "web"),
        (4, target_text, "web"),
        (4, generate_text(1), "web"),
        (None, target_text, "books"),
        (None, generate_text(2), "books"),
        (-(2**63), f"{generate_text(3, 30_000)}\n{target_text}", "books"),
    ]
    return with_conflicting_columns(table(spark, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]
