"""Setting the `status` of bronze rows by payload, on plain Parquet.

Parquet has no row-level UPDATE, so a status merge rewrites the partitions that hold
matched rows: every row of those partitions is left-joined to the distinct
(payload, new status) pairs and the partitions are swapped in by dynamic overwrite.
Row count and every other column are preserved; untouched partitions are not read
back or rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.tables import overwrite_partitions
from siltworks.schemas import TableSpec
from siltworks.sources.tables import read_table


class StatusConflict(ValueError):
    """One payload was given two different target statuses."""


def merge_status(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    source: DataFrame,
    from_status: str | None = None,
    check_conflicts: bool = True,
    partitions: list | None = None,
) -> None:
    """Set `status` on every stored row whose `value` equals a source payload.

    `source` has columns `value` and `status` (the target status). Repeated pairs
    count once; a NULL payload never matches. With `from_status`, only rows whose
    current status equals it change, so an already repaired row is never moved back.
    If one payload carries two target statuses, nothing is written and
    `StatusConflict` is raised; callers whose source gives one status per payload by
    construction (a staged, parsed batch) may skip that check.

    `partitions`, when given, lists the only partition values that can hold matched
    rows (the partitions a staged batch came from); both reads of the table are then
    pruned to them instead of scanning every partition for candidates.

    The source and the table are read in the same job that writes, so the source may
    be computed from the table itself: files are swapped only when the job commits.
    """
    pairs = source.where(F.col("value").isNotNull()).select("value", "status").distinct()
    if check_conflicts and pairs.groupBy("value").count().where(F.col("count") > 1).limit(1).count():
        raise StatusConflict("a payload was given more than one target status")

    overwrite_partitions(status_rewrite(spark, spec, path, pairs, from_status, partitions), spec, path)
    spark.catalog.refreshByPath(path)


def mark_rows(spark: SparkSession, spec: TableSpec, path: str, marks: DataFrame, partitions: list,
              batches: list | None = None, from_status: str | None = None) -> None:
    """Set `status` on the stored rows that `marks` names by `_row_id`, each id once.

    `partitions` lists the partition values that hold those rows, and `batches` the batches
    in them (default: all); only these are rewritten. With `from_status`, all marked rows have
    that status, so no other row is moved between tasks.
    Row ids are unique, so no key of the join is hot, however often a payload repeats.
    """
    rows = marked_rows(spark, spec, path, marks, partitions, batches, from_status)
    overwrite_partitions(rows, spec, path, rebalance=from_status is None)
    spark.catalog.refreshByPath(path)


def marked_rows(spark: SparkSession, spec: TableSpec, path: str, marks: DataFrame, partitions: list,
                batches: list | None = None, from_status: str | None = None) -> DataFrame:
    """Every row of the given partitions (and batches), with its new status if `marks` has one.

    With `from_status`, only rows of that status are looked up, and come grouped by partition.
    """
    stored = read_table(spark, spec, path, technical=True).where(F.col(spec.partition_by).isin(list(partitions)))
    if batches is not None:
        stored = stored.where(F.col(spec.batch_by).isin(list(batches)))
    marks = marks.select("_row_id", F.col("status").alias("_target_status"))
    eligible = F.lit(True) if from_status is None else F.col("status").eqNullSafe(from_status)
    marked = stored.where(eligible).join(marks, "_row_id", "left").withColumn(
        "status", F.coalesce("_target_status", "status")
    ).drop("_target_status")
    if from_status is None:
        return marked
    return marked.hint("rebalance", *spec.partition_columns).unionByName(stored.where(~eligible))


def status_rewrite(spark: SparkSession, spec: TableSpec, path: str, pairs: DataFrame,
                   from_status: str | None = None, partitions: list | None = None) -> DataFrame:
    """Every row of the partitions holding a matched row, with its new status.

    `pairs` holds distinct (`value`, `status`) pairs. The result has the table's
    stored columns and is written back with dynamic partition overwrite.
    """
    part = spec.partition_by
    bronze = read_table(spark, spec, path, technical=True)
    if partitions is not None:
        bronze = bronze.where(F.col(part).isin(list(partitions)))
    candidates = bronze if from_status is None else bronze.where(F.col("status") == from_status)
    touched = candidates.join(pairs, "value", "left_semi").select(*spec.partition_columns).distinct()
    rows = bronze.join(touched, spec.partition_columns, "left_semi")
    targets = pairs.withColumnRenamed("status", "_target_status")
    eligible = F.col("_target_status").isNotNull()
    if from_status is not None:
        eligible = eligible & (F.col("status") == from_status)
    updated = rows.join(targets, "value", "left").withColumn(
        "status", F.when(eligible, F.col("_target_status")).otherwise(F.col("status"))
    )
    return updated.drop("_target_status")
