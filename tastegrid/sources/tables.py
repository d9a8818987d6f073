"""Reads input tables by name and writes plain output tables.

The format is inferred from a ``.csv``, ``.json`` or ``.jsonl`` extension and defaults to Parquet.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tastegrid.errors import InputError, require_columns
from tastegrid.sources import files
from tastegrid.sources.dataset import Dataset, Tables, table_path
from tastegrid.sources.feeds import ParseResult, parse_business_dump, parse_review_dump

# Timestamps are declared as instants, so stored values without a time zone are read as UTC in any session.
SCHEMAS = {
    "reviews": "review_id string, user_id string, business_id string, rating double, review_date string",
    "businesses": "business_id string, city string, latitude double, longitude double, categories string",
    "map_features": (
        "feature_id bigint, layer string, fclass string, paths array<array<struct<lon: double, lat: double>>>"
    ),
    "review_feed": "line_id bigint, received_at timestamp, raw_line string",
    "business_feed": "line_id bigint, received_at timestamp, raw_line string",
    "feature_files": "line_id bigint, file_name string, line_no int, raw_line string",
    "served_lists": "list_id bigint, user_id string, ranker string, served_at timestamp, business_ids array<string>",
    "batch_losses": "run_id string, epoch int, phase string, step int, batch_rows int, loss double",
    "model_features": "feature string, feature_no int, mean double, scale double",
    "model_weights": "tower string, layer_no int, unit_no int, bias double, weights array<double>",
    "item_embeddings": "business_id string, vector array<double>",
}
# Reviews may be raw or preprocessed, with string or typed columns, so use the Parquet or CSV file's own schema.
SELF_DESCRIBING_TABLES = {"reviews"}
JSON_DUMP_PARSERS = {"reviews": parse_review_dump, "businesses": parse_business_dump}
# Renaming applies to the JSON fields of these tables, not to their columns.
FEED_TABLES = {"review_feed", "business_feed"}
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Size range in which repartitioning is worthwhile: (minimum total bytes, maximum bytes per core).
REPARTITION_BYTES_RANGE = (1 << 20, 32 << 20)


def read_table(spark: SparkSession, data: Tables, name: str) -> DataFrame:
    """Read an input table with column names trimmed and mapped to canonical names. Malformed JSON dump lines are skipped."""
    source = _resolve_source(data, name)
    schema = SCHEMAS.get(name)
    column_mapping = _get_column_mapping(data, name)
    if isinstance(source, DataFrame):
        return _rename_columns(strip_column_names(source), column_mapping, name)
    file_format = _infer_format(source)
    reader = spark.read.format(file_format)
    if file_format == "csv":
        multiline = Dataset.of(data).multiline_csv
        multiline = (
            _has_unclosed_quote(spark.read.text(source))
            if multiline is None
            else multiline
        )
        raw_df = reader.options(
            **CSV_OPTIONS, multiLine=multiline, enforceSchema=False
        ).load(source)
        raw_df = _rename_columns(strip_column_names(raw_df), column_mapping, name)
        return (
            raw_df
            if schema is None or name in SELF_DESCRIBING_TABLES
            else _cast_to_schema(raw_df, schema)
        )
    if file_format == "json" and name in JSON_DUMP_PARSERS:
        return read_dump(spark, data, name).accepted
    if schema is None or name in SELF_DESCRIBING_TABLES:
        return _rename_columns(
            strip_column_names(reader.load(source)), column_mapping, name
        )
    return _rename_columns(
        reader.schema(_to_source_schema(schema, column_mapping)).load(source),
        column_mapping,
        name,
    )


def read_dump(spark: SparkSession, data: Tables, name: str) -> ParseResult:
    """Parse a ``reviews`` or ``businesses`` JSON dump into accepted and rejected rows. Raise if no record has a required field."""
    source = _resolve_source(data, name)
    if isinstance(source, DataFrame) or source.rstrip("/").endswith(
        (".parquet", ".csv")
    ):
        raise InputError(f"{name} must be the path of a dump in JSON lines")
    return JSON_DUMP_PARSERS[name](
        repartition_if_small(spark.read.text(source)).toDF("raw_line"),
        Dataset.of(data).renamed(name),
    )


def read_stream(
    spark: SparkSession, data: Tables, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream files from a table's directory with its declared schema, or use the stream supplied for it."""
    source = _resolve_source(data, name)
    column_mapping = _get_column_mapping(data, name)
    if isinstance(source, DataFrame):
        return _rename_columns(source, column_mapping, name)
    reader = spark.readStream.format(_infer_format(source)).schema(
        _to_source_schema(SCHEMAS[name], column_mapping)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, source):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        source = f"{source[:-1]}[{source[-1]}]"
    return _rename_columns(reader.load(source), column_mapping, name)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores for compute-heavy processing.

    Spark sizes tasks by input bytes and would create only one or two. Larger tables are returned unchanged.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < cores:
        return df
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    return (
        df.repartition(cores, *keys)
        if REPARTITION_BYTES_RANGE[0] < total_bytes < cores * REPARTITION_BYTES_RANGE[1]
        else df
    )


def strip_column_names(df: DataFrame) -> DataFrame:
    names = [name.strip() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InputError(
            f"column names collide after trimming: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def local_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as model statistics."""
    fields = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], to_arrow_schema(fields)
    )
    return spark.createDataFrame(arrow_table, fields).coalesce(1)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``<folder>/<name>.parquet``, replacing any previous output, and read it back."""
    path = table_path(folder, name)
    with files.replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>.csv`` with a header in each part file, and read it back. Null strings become empty."""
    path = f"{folder}/{name}.csv"
    with files.replacing(df.sparkSession, path) as staging_path:
        df.write.options(**CSV_OPTIONS).csv(staging_path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(path)
        .fillna("")
    )


def _resolve_source(data: Tables, name: str) -> str | DataFrame:
    dataset = Dataset.of(data)
    if not dataset.folder and name not in dataset.tables:
        raise InputError(f"the table {name} was not given")
    return dataset.path(name) or dataset.tables[name]


def _get_column_mapping(data: Tables, name: str) -> Mapping[str, str]:
    return {} if name in FEED_TABLES else Dataset.of(data).renamed(name)


def _rename_columns(
    df: DataFrame, column_mapping: Mapping[str, str], table_name: str
) -> DataFrame:
    if not column_mapping:
        return df
    require_columns(df, column_mapping.values(), table_name)
    source_to_canonical = {
        source_name: name for name, source_name in column_mapping.items()
    }
    pruned_df = df.drop(
        *(name for name in column_mapping if name not in source_to_canonical)
    )
    return pruned_df.toDF(
        *(source_to_canonical.get(name, name) for name in pruned_df.columns)
    )


def _to_source_schema(schema: str, column_mapping: Mapping[str, str]) -> StructType:
    fields = StructType.fromDDL(schema)
    return StructType(
        [
            StructField(column_mapping.get(field.name, field.name), field.dataType)
            for field in fields
        ]
    )


def _has_unclosed_quote(lines: DataFrame) -> bool:
    return not lines.where(
        col("value").contains('"') & (regexp_count("value", lit('"')) % 2 == 1)
    ).isEmpty()


def _cast_to_schema(raw_df: DataFrame, schema: str) -> DataFrame:
    fields = (
        field for field in StructType.fromDDL(schema) if field.name in raw_df.columns
    )
    return raw_df.select(
        *(
            raw_df[field.name].try_cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def _infer_format(path: str) -> str:
    suffix = path.rstrip("/").removesuffix(".gz").rpartition(".")[2].lower()
    return {"csv": "csv", "json": "json", "jsonl": "json"}.get(suffix, "parquet")
