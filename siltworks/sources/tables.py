"""Reading stored tables by path with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.schemas import TableSpec


def read_table(spark: SparkSession, spec: TableSpec, path: str, technical: bool = False, folder: str = "") -> DataFrame:
    """Read a stored table by path with its declared schema, columns in contract order.

    The partition column comes back in its contract place (Spark appends it last),
    rows of the NULL partition come back with a NULL value, and an empty table reads
    as no rows with the same schema. With `technical=True` the hidden technical
    columns follow the contract columns. `folder` names a partition's folder below `path`, to
    read it without listing the others.
    """
    df = spark.read.schema(spec.stored_schema).option("basePath", path).parquet(f"{path}/{folder}".rstrip("/"))
    columns = spec.columns + (spec.technical_columns if technical else [])
    return df.select(*columns)
