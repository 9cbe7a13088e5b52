"""Writing stored tables: checked appends, overwrites, partition rewrites and staging."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.schemas import TableSpec
from siltworks.workspace import Workspace


class SchemaMismatch(ValueError):
    """A batch does not match the column names, order and types of its table."""


def _signature(schema: StructType) -> list[tuple[str, str]]:
    # simpleString leaves nullability out, at every nesting level.
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(batch: DataFrame, spec: TableSpec) -> None:
    """Raise `SchemaMismatch` unless the batch has exactly the table's contract columns.

    Names are compared case-sensitively, in order, with their types; nullability is
    ignored. Technical columns of the table may follow the contract columns.
    """
    width = len(spec.columns)
    head = StructType(batch.schema.fields[:width])
    tail = batch.columns[width:]
    if _signature(head) != _signature(spec.schema) or any(
        name not in spec.technical_columns for name in tail
    ):
        raise SchemaMismatch(
            f"batch for {spec.name} has columns {_signature(batch.schema)}, "
            f"expected {_signature(spec.schema)}"
        )


def _stored_columns(batch: DataFrame, spec: TableSpec) -> DataFrame:
    present = set(batch.columns)
    technical = [
        (F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in StructType.fromDDL(spec.technical_ddl).fields
    ] if spec.technical_ddl else []
    return batch.select(*spec.columns, *technical)


#: Stored payloads take about 45 % less room than with Spark's default for Parquet.
COMPRESSION = "zstd"


@contextmanager
def _open_files(spark: SparkSession, number: int) -> Iterator[None]:
    """Let a task write to the files of so many partitions at once. Only the rows of any more are sorted first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(number))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(df: DataFrame, spec: TableSpec, path: str, mode: str, dynamic: bool = False,
           rebalance: bool = True) -> None:
    if spec.partition_by and rebalance:
        # Group each partition value into few files; AQE splits values that are too big.
        df = df.hint("rebalance", *spec.partition_columns)
    writer = df.write.mode(mode).format("parquet").option("compression", COMPRESSION)
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_columns)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    # Rows that are written as they are dealt out can be too many for a task to sort in memory.
    with nullcontext() if rebalance else _open_files(df.sparkSession, 8):
        writer.save(path)


_created: set[tuple[str, str]] = set()


def create_table(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Create an empty table at `path`, so readers find it before the first append.

    Appending no rows leaves an existing table unchanged; tables already created by
    this process are skipped without a job.
    """
    if (spec.name, path) in _created:
        return
    _write(spark.createDataFrame([], spec.stored_schema), spec, path, "append", rebalance=False)
    _created.add((spec.name, path))


def append_checked(batch: DataFrame, spec: TableSpec, path: str, rebalance: bool = True) -> None:
    """Append a batch after `check_schema`; a mismatched batch writes nothing."""
    check_schema(batch, spec)
    _write(_stored_columns(batch, spec), spec, path, "append", rebalance=rebalance)


def overwrite_table(batch: DataFrame, spec: TableSpec, path: str) -> None:
    """Replace the whole table with a batch (which must not be read from `path`)."""
    check_schema(batch, spec)
    _write(_stored_columns(batch, spec), spec, path, "overwrite")


def overwrite_partitions(rows: DataFrame, spec: TableSpec, path: str, rebalance: bool = True) -> None:
    """Replace exactly the partitions present in `rows`, leaving all others alone.

    Dynamic partition overwrite stages the new files and swaps partition folders at
    commit, so `rows` may be computed from the same table. Without `rebalance` the rows
    are written as they are dealt out.
    """
    if not spec.partition_by:
        raise ValueError(f"{spec.name} is not partitioned; refusing an in-place rewrite")
    _write(_stored_columns(rows, spec), spec, path, "overwrite", dynamic=True, rebalance=rebalance)


def data_files(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """The data files of a stored table: its partition columns, `path` and `length` in bytes. None is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    types = {field.name: field.dataType for field in spec.stored_schema.fields}
    columns = [F.col(name).cast(types[name]).alias(name) if name in files.columns else F.lit(None).cast(types[name]).alias(name)
               for name in spec.partition_columns]
    return files.select(*columns, "path", "length")


def stage(df: DataFrame, workspace: Workspace, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This computes the result once for several later actions and cuts its lineage,
    so it survives both executor loss and later rewrites of the tables it came from.
    """
    path = workspace.staging(label)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a small result with the executors for the length of a `with` block, which saves writing and emptying a copy."""
    rows = df.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(df: DataFrame, workspace: Workspace, label: str) -> Iterator[DataFrame]:
    """Like `stage`, for the length of a `with` block; the stored copy is emptied after it.

    So no second copy of people's data outlives the step that needed it.
    """
    spark, path = df.sparkSession, workspace.staging(label)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
