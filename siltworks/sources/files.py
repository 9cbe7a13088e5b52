"""File sources: raw JSON lines and whole JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.schemas import MOVIE_DOCUMENT_DDL

RAW_TEXT_SCHEMA = "value STRING"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line below `path`: `value` unparsed, and its `_source_file`.

    The one-column text schema means no line is parsed, trimmed or dropped here;
    large files are split across tasks.
    """
    return (
        spark.read.schema(RAW_TEXT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("_source_file"))
    )


def _below(path: Column, folder: str) -> Column:
    """The part of a file's path below the folder that was read."""
    return F.substring_index(path, folder.rstrip("/"), -1)


def read_document_files(spark: SparkSession, path: str, path_contains: str = "movie_") -> DataFrame:
    """Whole files whose path below `path` contains `path_contains`, in a folder's name or their own.

    Returns `file_path` and `content`, one row per file.
    """
    file_path = F.col("_metadata.file_path")
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .where(F.contains(_below(file_path, path), F.lit(path_contains)))
        .select(file_path.alias("file_path"), F.col("value").alias("content"))
    )


def documents_from_table(documents: DataFrame, path_contains: str = "movie_", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a (file_path, content) table whose path contains `path_contains` anywhere, with the `keep` columns."""
    return documents.where(F.contains("file_path", F.lit(path_contains))).select("file_path", "content", *keep)


def read_json_documents(documents: DataFrame, ddl: str = MOVIE_DOCUMENT_DDL, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each document's `content` as one JSON object with a declared schema.

    A document that is not valid JSON (for example a truncated file) gives a NULL
    `doc`. Parsing a column instead of reading multi-line JSON files keeps every
    document independent, so the work spreads over all tasks without a schema pass.
    """
    return documents.select("file_path", *keep, F.from_json("content", ddl).alias("doc"))
