"""The refinery's runs: raw -> bronze -> silver, quarantine, repair and rebuild.

Every step that moves rows between tables follows the same safe order:

1. stage the batch once in the shared folder (parsed, with each bronze row's id),
2. append its rows to silver,
3. set the bronze statuses.

A run that stops after step 2 leaves its bronze rows in their old status and a marker
that it has not finished. Only the run after such a marker reads silver: it stages the
rows again, leaves out those that are there already and completes step 3. Nothing is
loaded twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.casts import lenient_int
from siltworks.functions.payloads import parse_activity
from siltworks.operators.bronze import ingest_lines
from siltworks.operators.catalog import register_table, use_database
from siltworks.operators.loads import Load, begin_load, finish_load
from siltworks.operators.records import ACTIVITY, RecordSpec, target_status
from siltworks.operators.repair import (
    assert_unique_users,
    latest_snapshot,
    repair_rows,
    repair_rows_in_time,
    usable_devices,
)
from siltworks.operators.status import mark_rows
from siltworks.operators.tables import (
    append_checked,
    create_table,
    data_files,
    held,
    overwrite_partitions,
    overwrite_table,
    stage,
    staged,
)
from siltworks.schemas import USERS, TableSpec
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace


INGESTED_FILES = TableSpec("ingested_files", "_source_file STRING, _batch STRING")


def tables(record: RecordSpec, workspace: Workspace) -> tuple[str, str]:
    """Bronze and silver paths of a record type inside a workspace."""
    return workspace.path(record.name, "bronze"), workspace.path(record.name, "silver")


def read_bronze(spark: SparkSession, record: RecordSpec, workspace: Workspace,
                technical: bool = False) -> DataFrame:
    return read_table(spark, record.bronze, tables(record, workspace)[0], technical)


def read_silver(spark: SparkSession, record: RecordSpec, workspace: Workspace,
                technical: bool = False) -> DataFrame:
    return read_table(spark, record.silver, tables(record, workspace)[1], technical)


def ensure_tables(spark: SparkSession, record: RecordSpec, workspace: Workspace) -> None:
    bronze, silver = tables(record, workspace)
    create_table(spark, record.bronze, bronze)
    create_table(spark, record.silver, silver)


# --- raw -> bronze ---------------------------------------------------------------

def raw_to_bronze(spark: SparkSession, record: RecordSpec, workspace: Workspace, raw: DataFrame,
                  ingest_time: datetime | None = None, datasource: str | None = None, batch: str | None = None) -> None:
    """Append raw lines (`value`, optional `_source_file`) to bronze with status 'new', as a `batch` of that name."""
    ensure_tables(spark, record, workspace)
    ingest_lines(spark, raw, record.bronze, tables(record, workspace)[0], ingest_time, datasource, batch)


def _new_names(spark: SparkSession, record: RecordSpec, workspace: Workspace) -> DataFrame | None:
    """Raw files of the bronze batches that the table of ingested files does not cover yet."""
    bronze, names = tables(record, workspace)[0], workspace.path(record.name, "ingested_files")
    create_table(spark, INGESTED_FILES, names)
    spark.catalog.refreshByPath(names)
    # Listing the data files tells the batches without opening one.
    stored = data_files(spark, record.bronze, bronze).select(record.bronze.batch_by).distinct()
    covered = spark.read.schema(INGESTED_FILES.ddl).parquet(names).select(record.bronze.batch_by).distinct()
    batches = [row[0] for row in stored.join(covered, record.bronze.batch_by, "left_anti").collect()]
    if not batches:
        return None
    rows = read_bronze(spark, record, workspace, technical=True).where(F.col(record.bronze.batch_by).isin(batches))
    return rows.select(*INGESTED_FILES.columns).distinct()


def unseen_files(spark: SparkSession, record: RecordSpec, workspace: Workspace, raw: DataFrame) -> DataFrame:
    """The raw lines of files (`_source_file`) that no earlier run has brought to bronze.

    Lines that name no file are always new. The names of ingested files are kept in a small
    table, which is first brought up to date from the bronze batches that came since.
    """
    if "_source_file" not in raw.columns:
        return raw
    ensure_tables(spark, record, workspace)
    names = workspace.path(record.name, "ingested_files")
    added = _new_names(spark, record, workspace)
    if added is not None:
        append_checked(added, INGESTED_FILES, names)
        spark.catalog.refreshByPath(names)
    seen = spark.read.schema(INGESTED_FILES.ddl).parquet(names).select("_source_file").distinct()
    return raw.join(seen, "_source_file", "left_anti")


# --- bronze -> silver ------------------------------------------------------------

#: Where a bronze row is stored, carried along with each parsed row.
PLACE = ("_row_id", "p_ingestdate", "_batch")

#: All else of a bronze row but its payload and status, so that the row can be written again without a lookup.
REST = ("datasource", "ingesttime", "_source_file", *PLACE)


def _in_batches(bronze: DataFrame, ingest_dates: list | None, batches: list | None) -> DataFrame:
    for column, values in (("p_ingestdate", ingest_dates), ("_batch", batches)):
        if values is not None:
            bronze = bronze.where(F.col(column).isin(list(values)))
    return bronze


def new_batch(spark: SparkSession, record: RecordSpec, workspace: Workspace,
              ingest_dates: list | None = None, batches: list | None = None) -> DataFrame:
    """The parsed bronze rows with status 'new', with the other columns of the bronze row.

    `ingest_dates` and `batches` limit the scan to those bronze partitions.
    """
    bronze = read_bronze(spark, record, workspace, technical=True).where(F.col("status") == "new")
    return record.parse(_in_batches(bronze, ingest_dates, batches), REST)


def stage_new_batch(spark: SparkSession, record: RecordSpec, workspace: Workspace,
                    ingest_dates: list | None = None) -> DataFrame:
    """`new_batch`, stored in the shared folder; for callers that take the steps of a load one by one."""
    return stage(new_batch(spark, record, workspace, ingest_dates), workspace, f"{record.name}-batch")


@dataclass(frozen=True)
class BatchPartitions:
    """Partition values a staged batch touches: bronze ingest dates and batches, and silver values."""

    ingest_dates: list
    batches: list
    silver_values: list


def batch_partitions(batch: DataFrame, silver_part: str) -> BatchPartitions:
    """The partition lists of a staged batch, from one small distinct query."""
    found = batch.select("p_ingestdate", "_batch", silver_part).distinct().collect()
    return BatchPartitions(*(sorted({row[i] for row in found if row[i] is not None}) for i in range(3)))


def _reached(spark: SparkSession, record: RecordSpec, workspace: Workspace, silver_values: list) -> DataFrame:
    """The silver partitions a batch could have reached: its own partition values and the NULL partition."""
    part = record.silver.partition_by
    return read_silver(spark, record, workspace, technical=True).where(
        F.col(part).isin(list(silver_values)) | F.col(part).isNull()
    )


def start_load(spark: SparkSession, record: RecordSpec, workspace: Workspace) -> Load:
    return begin_load(spark, workspace.path(record.name, "last_load"))


def _loaded_rows(spark: SparkSession, record: RecordSpec, workspace: Workspace, load: Load,
                 silver_values: list) -> DataFrame:
    """The rows that a load has brought to silver."""
    silver = _reached(spark, record, workspace, silver_values)
    return silver.where(F.col("_load") == load.name).select(*record.silver.columns)


def _not_yet_loaded(spark: SparkSession, record: RecordSpec, workspace: Workspace,
                    rows: DataFrame, silver_values: list) -> DataFrame:
    """The rows whose bronze row id is not yet in silver."""
    loaded = _reached(spark, record, workspace, silver_values).select("_bronze_row_id")
    return rows.join(loaded, rows["_bronze_row_id"] == loaded["_bronze_row_id"], "left_anti")


def append_to_silver(spark: SparkSession, record: RecordSpec, workspace: Workspace, rows: DataFrame,
                     origin: str | None, silver_values: list, load: Load) -> None:
    """Append silver rows (contract columns plus `_row_id`), after an interrupted load only those not there yet.

    `origin` labels every row; `None` keeps the rows' own `_origin` column.
    """
    batch = rows.select(
        *record.silver.columns,
        F.col("_row_id").alias("_bronze_row_id"),
        (F.col("_origin") if origin is None else F.lit(origin)).alias("_origin"),
        F.lit(load.name).alias("_load"),
    )
    if load.resumed:
        batch = _not_yet_loaded(spark, record, workspace, batch, silver_values)
    append_checked(batch, record.silver, tables(record, workspace)[1])


def append_clean(spark: SparkSession, record: RecordSpec, workspace: Workspace, batch: DataFrame,
                 parts: BatchPartitions | None = None, load: Load | None = None) -> None:
    """Append the staged rows with a usable key to silver (without `value`)."""
    parts = parts or batch_partitions(batch, record.silver.partition_by)
    append_to_silver(spark, record, workspace, batch.where(F.col(record.key).isNotNull()), "parse",
                     parts.silver_values, load or start_load(spark, record, workspace))


def mark_batch(spark: SparkSession, record: RecordSpec, workspace: Workspace, batch: DataFrame,
               parts: BatchPartitions | None = None, stored: DataFrame | None = None) -> None:
    """Set each staged 'new' row to 'loaded' or 'quarantined' in one rewrite of its bronze batches.

    The staged rows hold all 'new' rows of these batches, so they are written as they are staged,
    beside the stored rows of any other status. No row is looked up or moved between tasks.
    `stored` are the rows that bronze holds of these batches, for callers that know where they are.
    """
    path = tables(record, workspace)[0]
    marked = batch.select("value", target_status(record.key).alias("status"), *REST)
    if stored is None:
        parts = parts or batch_partitions(batch, record.silver.partition_by)
        stored = _in_batches(read_bronze(spark, record, workspace, technical=True), parts.ingest_dates, parts.batches)
    others = stored.where(~F.col("status").eqNullSafe("new"))
    overwrite_partitions(others.unionByName(marked), record.bronze, path, rebalance=False)
    spark.catalog.refreshByPath(path)


def bronze_to_silver(spark: SparkSession, record: RecordSpec, workspace: Workspace,
                     ingest_dates: list | None = None, batches: list | None = None) -> DataFrame:
    """Load the new bronze rows: clean rows to silver, every new row marked.

    Returns the rows that silver holds of this batch (contract columns). An empty
    batch changes neither table.
    """
    ensure_tables(spark, record, workspace)
    rows = new_batch(spark, record, workspace, ingest_dates, batches)
    with staged(rows, workspace, f"{record.name}-batch") as batch:
        parts = batch_partitions(batch, record.silver.partition_by)
        if not parts.ingest_dates:
            return read_silver(spark, record, workspace).where("false")
        load = start_load(spark, record, workspace)
        append_clean(spark, record, workspace, batch, parts, load)
        mark_batch(spark, record, workspace, batch, parts)
        finish_load(spark, load)
        return _loaded_rows(spark, record, workspace, load, parts.silver_values)


def load_stored_batch(spark: SparkSession, record: RecordSpec, workspace: Workspace, ingest_date: date, batch: str) -> None:
    """`bronze_to_silver` for one stored batch that has rows, without a look at the rest of the tables.

    Only the batch's own folder is listed and read, so a load takes no longer as bronze and silver
    come to hold the files of many batches.
    """
    stored = read_table(spark, record.bronze, tables(record, workspace)[0], True, f"p_ingestdate={ingest_date}/_batch={batch}")
    with staged(record.parse(stored.where(F.col("status") == "new"), REST), workspace, f"{record.name}-batch") as rows:
        if rows.isEmpty():  # a repeated load has nothing left to do
            return
        load = start_load(spark, record, workspace)
        reached = batch_partitions(rows, record.silver.partition_by).silver_values if load.resumed else []
        append_to_silver(spark, record, workspace, rows.where(F.col(record.key).isNotNull()), "parse", reached, load)
        mark_batch(spark, record, workspace, rows, stored=stored)
        finish_load(spark, load)


# --- the user dimension and repair -----------------------------------------------

def refresh_dimension(spark: SparkSession, workspace: Workspace, people: DataFrame) -> DataFrame:
    """Replace the stored user dimension with the latest snapshot of `people`."""
    overwrite_table(latest_snapshot(people), USERS, workspace.users)
    spark.catalog.refreshByPath(workspace.users)
    return read_table(spark, USERS, workspace.users)


def read_dimension(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return read_table(spark, USERS, workspace.users)


def repair_batch(spark: SparkSession, workspace: Workspace, checked: bool = False,
                 ingest_dates: list | None = None) -> DataFrame:
    """The quarantined activity rows that the stored dimension repairs.

    Fails before anything is written if the dimension repeats a user_id.
    `ingest_dates` limits the scan to those bronze partitions, for callers that know
    older quarantined rows were already tried against the same dimension.
    """
    dimension = read_dimension(spark, workspace)
    if not checked:
        assert_unique_users(dimension)
    quarantined = read_bronze(spark, ACTIVITY, workspace, technical=True).where(
        F.col("status") == "quarantined"
    )
    if ingest_dates is not None:
        quarantined = quarantined.where(F.col("p_ingestdate").isin(list(ingest_dates)))
    return repair_rows(quarantined, dimension, keep=PLACE)


def load_repaired(spark: SparkSession, workspace: Workspace, checked: bool = False,
                  ingest_dates: list | None = None) -> DataFrame:
    """Append repaired readings to silver and mark their bronze rows 'loaded'.

    Only rows that are 'quarantined' change; returns the repaired rows that silver
    holds. With nothing to repair, neither table changes.
    """
    ensure_tables(spark, ACTIVITY, workspace)
    return _load_repairs(spark, workspace, repair_batch(spark, workspace, checked, ingest_dates))


def load_repaired_in_time(spark: SparkSession, workspace: Workspace, people: DataFrame) -> DataFrame:
    """Load quarantined readings of users who have since left the dimension.

    Each takes the device from the snapshot of `people` in force when it was made. Tables
    change as in `load_repaired`; returns the repaired rows that silver holds.
    """
    ensure_tables(spark, ACTIVITY, workspace)
    quarantined = read_bronze(spark, ACTIVITY, workspace, technical=True).where(F.col("status") == "quarantined")
    return _load_repairs(spark, workspace, repair_rows_in_time(quarantined, people, PLACE))


def _load_repairs(spark: SparkSession, workspace: Workspace, repaired: DataFrame) -> DataFrame:
    with staged(repaired, workspace, "repair-batch") as batch:
        parts = batch_partitions(batch, ACTIVITY.silver.partition_by)
        if not parts.ingest_dates:
            return read_silver(spark, ACTIVITY, workspace).where("false")
        return load_rekeyed(spark, ACTIVITY, workspace, batch, parts)


def load_rekeyed(spark: SparkSession, record: RecordSpec, workspace: Workspace, batch: DataFrame,
                 parts: BatchPartitions) -> DataFrame:
    """Append staged rows that have got a key to silver and mark their bronze rows 'loaded'; the rows silver holds."""
    load = start_load(spark, record, workspace)
    append_to_silver(spark, record, workspace, batch, "repair", parts.silver_values, load)
    mark_rows(spark, record.bronze, tables(record, workspace)[0],
              batch.select("_row_id", F.lit("loaded").alias("status")), parts.ingest_dates, parts.batches, "quarantined")
    finish_load(spark, load)
    return _loaded_rows(spark, record, workspace, load, parts.silver_values)


# --- whole runs --------------------------------------------------------------------

def register_layers(spark: SparkSession, workspace: Workspace, record: RecordSpec,
                    with_users: bool = False) -> str:
    """Register the bronze and silver (and dimension) tables by name; restores the current database."""
    previous = spark.catalog.currentDatabase()
    database = workspace.database
    try:
        use_database(spark, database, workspace.catalog)
        bronze, silver = tables(record, workspace)
        register_table(spark, database, record.bronze, bronze)
        register_table(spark, database, record.silver, silver)
        if with_users:
            register_table(spark, database, USERS, workspace.users)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return database


def activity_run(spark: SparkSession, workspace: Workspace, lines: DataFrame, people: DataFrame,
                 ingest_time: datetime | None = None, datasource: str | None = None) -> DataFrame:
    """The whole activity job: dimension, ingest, load, quarantine and repair.

    Returns the silver table. Each raw file (`_source_file`) is ingested once, so a second
    run over the same lines adds nothing, and one with more files adds those files.
    """
    refresh_dimension(spark, workspace, people)
    assert_unique_users(read_dimension(spark, workspace))
    raw_to_bronze(spark, ACTIVITY, workspace, unseen_files(spark, ACTIVITY, workspace, lines),
                  ingest_time, datasource)
    # New rows are loaded and repaired in one pass; rows quarantined by earlier runs
    # are then retried against the refreshed dimension.
    load_new_activity(spark, workspace, checked=True)
    load_repaired(spark, workspace, checked=True)
    register_layers(spark, workspace, ACTIVITY, with_users=True)
    return read_silver(spark, ACTIVITY, workspace)


def parse_activity_keys(bronze: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Bronze rows parsed, with the device field as text and as the row's own key, if it is one."""
    return parse_activity(bronze, quarantine=True, keep=carried).withColumnRenamed(
        "device_id", "_device_text"
    ).withColumn("_own_device", lenient_int(F.col("_device_text")))


def resolve_activity_keys(bronze: DataFrame, dimension: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Parse bronze rows and give each its usable device, see `find_devices`."""
    return find_devices(parse_activity_keys(bronze, carried), dimension, carried)


def find_devices(parsed: DataFrame, dimension: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Give each row of `parse_activity_keys` its usable device: its own key, else a repair.

    A row whose integer device key is present keeps it (`_origin` 'parse'); a row
    without one whose text device field equals a current user id takes that user's
    device (`_origin` 'repair'); the rest get a NULL `device_id`. Only rows without
    a key of their own are looked up, so the many good rows are never shuffled. The
    parsed rows are read twice; where they are many, they are better staged first.
    """
    looked_up = parsed.where("_own_device IS NULL").join(
        usable_devices(dimension).withColumnRenamed("user_id", "_device_text"), "_device_text", "left")

    def keyed(rows: DataFrame, device: str, origin: str) -> DataFrame:
        return rows.select(
            "value", F.col(device).alias("device_id"), "steps", "eventtime", "name", "p_eventdate", *carried,
            F.when(F.col(device).isNotNull(), F.lit(origin)).alias("_origin"),
        )

    return keyed(parsed.where("_own_device IS NOT NULL"), "_own_device", "parse").unionByName(
        keyed(looked_up, "_repair_device", "repair"))


def load_new_activity(spark: SparkSession, workspace: Workspace, ingest_dates: list | None = None,
                      checked: bool = False) -> None:
    """Load the new activity rows with repair in one pass: one staged batch, one append, one marking.

    Equivalent to `bronze_to_silver` followed by `load_repaired` for these rows: rows
    with a usable key or a current user's device go to silver and become 'loaded',
    the rest 'quarantined'.
    """
    ensure_tables(spark, ACTIVITY, workspace)
    dimension = read_dimension(spark, workspace)
    if not checked:
        assert_unique_users(dimension)
    bronze = read_bronze(spark, ACTIVITY, workspace, technical=True).where(F.col("status") == "new")
    if ingest_dates is not None:
        bronze = bronze.where(F.col("p_ingestdate").isin(list(ingest_dates)))
    with staged(parse_activity_keys(bronze, REST), workspace, "activity-load") as rows:
        parts = batch_partitions(rows, ACTIVITY.silver.partition_by)
        if parts.ingest_dates:
            batch = find_devices(rows, dimension, REST)
            load = start_load(spark, ACTIVITY, workspace)
            append_to_silver(spark, ACTIVITY, workspace, batch.where(F.col("device_id").isNotNull()),
                             None, parts.silver_values, load)
            mark_batch(spark, ACTIVITY, workspace, batch, parts)
            finish_load(spark, load)


def load_activity_batch(spark: SparkSession, workspace: Workspace, ingest_date: date, batch: str, load: Load) -> None:
    """`load_new_activity` for one bronze batch of many, each too small to be worth the jobs that staging takes.

    Only the batch's own folder is read. `load` may cover several batches; the caller starts and finishes it.
    The dimension must have been checked.
    """
    folder = f"p_ingestdate={ingest_date}/_batch={batch}"
    stored = read_table(spark, ACTIVITY.bronze, tables(ACTIVITY, workspace)[0], True, folder)
    with held(parse_activity_keys(stored.where(F.col("status") == "new"), REST)) as rows:
        found = find_devices(rows, read_dimension(spark, workspace), REST)
        reached = batch_partitions(rows, ACTIVITY.silver.partition_by).silver_values if load.resumed else []
        append_to_silver(spark, ACTIVITY, workspace, found.where(F.col("device_id").isNotNull()), None, reached, load)
        mark_batch(spark, ACTIVITY, workspace, found, stored=stored)


def rebuild_activity(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Recompute silver activity from all of bronze, repairs included, and reset statuses.

    Silver is replaced; every bronze row becomes 'loaded' if it gave a silver row and
    'quarantined' otherwise, nothing else changes. Rerunning gives the same tables.
    """
    dimension = read_dimension(spark, workspace)
    assert_unique_users(dimension)
    bronze_path, silver_path = tables(ACTIVITY, workspace)
    bronze = read_bronze(spark, ACTIVITY, workspace, technical=True)
    with staged(parse_activity_keys(bronze, REST), workspace, "rebuild") as parsed:
        rows = find_devices(parsed, dimension, REST)
        silver_rows = rows.where(F.col("device_id").isNotNull()).select(
            *ACTIVITY.silver.columns, F.col("_row_id").alias("_bronze_row_id"), "_origin",
        )
        overwrite_table(silver_rows, ACTIVITY.silver, silver_path)
        statuses = rows.select(
            "datasource", "ingesttime", "value",
            target_status("device_id").alias("status"),
            "p_ingestdate", "_source_file", "_row_id", "_batch",
        )
        overwrite_partitions(statuses, ACTIVITY.bronze, bronze_path)
    spark.catalog.refreshByPath(bronze_path)
    spark.catalog.refreshByPath(silver_path)
    return read_silver(spark, ACTIVITY, workspace)


def rebuild_silver(spark: SparkSession, record: RecordSpec, workspace: Workspace) -> DataFrame:
    """Recompute a record type's silver from every bronze row, without repair."""
    bronze_path, silver_path = tables(record, workspace)
    bronze = read_bronze(spark, record, workspace, technical=True)
    carried = ("datasource", "ingesttime", "p_ingestdate", "_source_file", "_row_id", "_batch")
    with staged(record.parse(bronze, carried), workspace, f"{record.name}-rebuild") as rows:
        silver_rows = rows.where(F.col(record.key).isNotNull()).select(
            *record.silver.columns, F.col("_row_id").alias("_bronze_row_id"),
            F.lit("parse").alias("_origin"),
        )
        overwrite_table(silver_rows, record.silver, silver_path)
        statuses = rows.select(
            "datasource", "ingesttime", "value", target_status(record.key).alias("status"),
            "p_ingestdate", "_source_file", "_row_id", "_batch",
        )
        overwrite_partitions(statuses, record.bronze, bronze_path)
    spark.catalog.refreshByPath(bronze_path)
    spark.catalog.refreshByPath(silver_path)
    return read_silver(spark, record, workspace)
