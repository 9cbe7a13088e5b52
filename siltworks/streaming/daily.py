"""Running daily step totals per device over the raw activity stream.

Each micro-batch is aggregated on its own, per device and UTC event day, and its
partial totals are added into a result table partitioned by event day. The table
is the running state: only the days a batch touches are read and rewritten, so a
line landing any time after its event still counts, and nothing is kept in a
state store that would grow with every device and day ever seen.

Every result row records the last micro-batch (epoch) added into it. A replayed
epoch finds its own number on the rows it already updated and adds nothing to
them, so no line is counted twice, even if an earlier attempt committed only some
of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siltworks.functions.payloads import parse_activity
from siltworks.operators.tables import create_table, overwrite_partitions, stage
from siltworks.plans.reports import daily_steps
from siltworks.schemas import TableSpec
from siltworks.sources.tables import read_table
from siltworks.streaming.ingest import read_raw_stream
from siltworks.workspace import Workspace

DAILY_STEPS = TableSpec(
    "daily_steps", "device_id INT, p_eventdate DATE, readings BIGINT, total_steps BIGINT",
    "p_eventdate", "_applied_epoch BIGINT",
)


def batch_totals(lines: DataFrame) -> DataFrame:
    """Readings and steps per (device, UTC event day) of usable lines (key and time present)."""
    usable = parse_activity(lines).where(
        F.col("device_id").isNotNull() & F.col("eventtime").isNotNull())
    return daily_steps(usable)


def add_totals(spark: SparkSession, totals: DataFrame, path: str, epoch: int) -> None:
    """Add one micro-batch's partial totals into the running table, once per epoch."""
    create_table(spark, DAILY_STEPS, path)
    spark.catalog.refreshByPath(path)
    keys = ["device_id", "p_eventdate"]
    days = totals.select("p_eventdate").distinct()
    current = read_table(spark, DAILY_STEPS, path, technical=True).join(days, "p_eventdate", "left_semi")
    incoming = totals.select(*keys, F.col("readings").alias("_add_readings"),
                             F.col("total_steps").alias("_add_steps"))
    merged = current.join(incoming, keys, "full_outer")
    adds = F.col("_add_readings").isNotNull() & (
        F.col("_applied_epoch").isNull() | (F.col("_applied_epoch") < epoch))
    steps = F.when(F.col("total_steps").isNull() & F.col("_add_steps").isNull(), F.lit(None)) \
        .otherwise(F.coalesce("total_steps", F.lit(0)) + F.coalesce("_add_steps", F.lit(0)))
    result = merged.select(
        *keys,
        F.when(adds, F.coalesce("readings", F.lit(0)) + F.col("_add_readings"))
        .otherwise(F.col("readings")).alias("readings"),
        F.when(adds, steps).otherwise(F.col("total_steps")).cast("bigint").alias("total_steps"),
        F.when(adds, F.lit(epoch)).otherwise(F.col("_applied_epoch")).cast("bigint").alias("_applied_epoch"),
    )
    overwrite_partitions(result.select(*DAILY_STEPS.columns, "_applied_epoch"), DAILY_STEPS, path)
    spark.catalog.refreshByPath(path)


def start_daily_steps(spark: SparkSession, workspace: Workspace, raw_dir: str, name: str = "daily",
                      max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start the running daily totals over the raw activity folder, until it is consumed."""
    path = workspace.path("daily_steps")

    def process(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        # Stage the batch's partial totals once: the merge reads them twice.
        totals = stage(batch_totals(batch), workspace, f"{name}-{epoch}")
        add_totals(session, totals, path, epoch)

    lines = read_raw_stream(spark, raw_dir, max_files_per_batch)
    return lines.writeStream.foreachBatch(process) \
        .option("checkpointLocation", workspace.path("checkpoints", name)) \
        .trigger(availableNow=True).start()


def read_daily_steps(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return read_table(spark, DAILY_STEPS, workspace.path("daily_steps"))
