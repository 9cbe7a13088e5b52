"""Reading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """The input table `name`, stored as `<input_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def delivered_lines(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """A feed of delivered lines as raw input: `value` and the raw file it came in."""
    return load(spark, input_dir, name).select("value", F.col("file_name").alias("_source_file"))
