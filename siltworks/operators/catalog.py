"""Naming stored tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.tables import overwrite_table
from siltworks.schemas import TableSpec
from siltworks.workspace import Workspace


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def use_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is absent and make it the current one."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    spark.catalog.setCurrentDatabase(database)


def register_table(spark: SparkSession, database: str, spec: TableSpec, path: str,
                   name: str | None = None) -> str:
    """Register `path` under a table name, replacing an earlier registration.

    Dropping the old name keeps its files (the table is external). Partitions already
    on disk are made visible, so the table reads all stored rows at once. Every partition
    column must be declared, so the technical one is the last column of the named table.
    """
    qualified = f"{_quote(database)}.{_quote(name or spec.name)}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    partitioned = f" PARTITIONED BY ({', '.join(map(_quote, spec.partition_columns))})" if spec.partition_by else ""
    ddl = f"{spec.ddl}, {_quote(spec.batch_by)} STRING" if spec.batch_by else spec.ddl
    spark.sql(
        f"CREATE TABLE {qualified} ({ddl}) USING PARQUET{partitioned} "
        f"LOCATION {_literal(path)}"
    )
    if spec.partition_by:
        spark.catalog.recoverPartitions(qualified)
    return qualified


def create_table_as_select(spark: SparkSession, database: str, spec: TableSpec, query: DataFrame,
                           path: str) -> str:
    """Replace a named table with the result of a query, written to `path`."""
    overwrite_table(query, spec, path)
    return register_table(spark, database, spec, path)


def empty_partitions(spark: SparkSession, workspace: Workspace, spec: TableSpec, path: str,
                     values: list[tuple]) -> None:
    """Remove all rows of some partitions of a stored table, given by the values of their partition columns."""
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        table = register_table(spark, workspace.database, spec, path, f"{spec.name}_emptied")
        columns = ", ".join("NULL" for name in spec.columns if name != spec.partition_by)
        for partition in values:
            literals = ["NULL" if value is None else _literal(str(value)) for value in partition]
            where = ", ".join(f"{_quote(name)} = {value}" for name, value in zip(spec.partition_columns, literals))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({where}) SELECT {columns} WHERE false")
        spark.sql(f"DROP TABLE {table}")
    finally:
        spark.catalog.setCurrentDatabase(previous)
