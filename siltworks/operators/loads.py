"""Markers of loads into silver, so that only a load that follows an interrupted one looks for rows already there."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from siltworks.operators.tables import create_table
from siltworks.schemas import TableSpec

LAST_LOAD = TableSpec("last_load", "load STRING, finished BOOLEAN")


@dataclass(frozen=True)
class Load:
    """One load into a silver table. After an interrupted load, `resumed` is true and the name is that load's."""

    name: str
    resumed: bool
    path: str


def _note(spark: SparkSession, load: str, finished: bool, path: str) -> None:
    # One row made inside Spark starts no Python worker.
    row = spark.range(1, numPartitions=1).select(F.lit(load).alias("load"), F.lit(finished).alias("finished"))
    row.write.mode("overwrite").parquet(path)


def begin_load(spark: SparkSession, path: str) -> Load:
    """Note in the marker table at `path` that a load has begun.

    Anything but a note that the load before has finished, such as a lost marker, counts as
    an interruption: checking silver once too often does no harm.
    """
    create_table(spark, LAST_LOAD, path)
    spark.catalog.refreshByPath(path)
    last = spark.read.schema(LAST_LOAD.ddl).parquet(path).collect()
    resumed = [row.finished for row in last] != [True]
    load = Load(last[0].load if last and resumed else uuid.uuid4().hex[:12], resumed, path)
    if not (last and resumed):
        _note(spark, load.name, False, path)
    return load


def finish_load(spark: SparkSession, load: Load) -> None:
    """Note that every row of the load is in silver and marked in bronze."""
    _note(spark, load.name, True, load.path)
